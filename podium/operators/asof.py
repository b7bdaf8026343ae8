"""Point-in-time lookup of dimension versions, and the version history of a dimension.

Both walk each key's timeline of change times. A plain window partitioned by
the key would sort all of a hot key's rows in one task, so the timeline is cut
into fixed time blocks: rows are windowed per (key, block), and what a block
needs from earlier or later blocks is carried over from a per-(key, block)
summary, which holds at most one row per block however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.schema import ATHLETE_KEY

# Width of the time blocks that split a key's timeline: one hour.
BLOCK_SECONDS = 3600


def time_block(c: Column, seconds: int = BLOCK_SECONDS) -> Column:
    """Number of the ``seconds``-wide block holding timestamp ``c`` (NULL for NULL)."""
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def _latest_change_time(
    records: DataFrame,
    times: DataFrame,
    key: str,
    record_time: str,
    block_seconds: int,
) -> DataFrame:
    """``records`` (non-NULL key) with ``_v``: the latest of ``times`` (``key``, ``_t``) not after the record's time.

    Within a (key, block) the records and the block's change times are ordered
    together (changes before records at equal times). Each record block also
    receives one carried row holding the latest change time of all earlier
    blocks of its key, which is older than anything in the block and so is
    what a record sees when its block has no earlier change.
    """
    rec = records.where(F.col(key).isNotNull()).withColumn("_b", time_block(F.col(record_time), block_seconds))
    chg = times.withColumn("_b", time_block(F.col("_t"), block_seconds))

    block_last = chg.groupBy(key, "_b").agg(F.max("_t").alias("_t"))
    rec_blocks = rec.where(F.col("_b").isNotNull()).select(key, "_b").distinct()
    earlier = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        rec_blocks.select(key, "_b", F.lit(None).cast("timestamp").alias("_t"), F.lit(0).alias("_kind"))
        .unionByName(block_last.withColumn("_kind", F.lit(1)))
        .withColumn("_carry", F.last("_t", ignorenulls=True).over(earlier))
        .where((F.col("_kind") == 0) & F.col("_carry").isNotNull())
        .select(key, "_b", F.col("_carry").alias("_t"), F.lit(0).alias("_kind"))
    )

    marks = chg.select(key, "_b", "_t", F.lit(0).alias("_kind")).unionByName(carried)
    events = rec.withColumn("_t", F.col(record_time)).withColumn("_kind", F.lit(1)).unionByName(
        marks, allowMissingColumns=True
    )
    within = Window.partitionBy(key, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("_v", F.last(F.when(F.col("_kind") == 0, F.col("_t")), ignorenulls=True).over(within))
        .where(F.col("_kind") == 1)
        .drop("_b", "_t", "_kind")
    )


def versions_at(
    records: DataFrame,
    base: DataFrame,
    changes: DataFrame,
    record_time: str = "timestamp",
    change_time: str = "changed_at",
    key: str = ATHLETE_KEY,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Pair each record with the dimension versions valid at its time.

    For a record of key ``a`` at time ``t`` the versions are the distinct
    change rows of ``a`` with the latest ``change_time`` not after ``t`` (all
    tied rows); when there is none (or ``t`` is NULL), the ``base`` rows of
    ``a`` (copies counting). Records with a NULL key are dropped. Returns the
    record columns plus the version's columns prefixed with ``v_``.

    No record is paired with anything but its own versions, and a hot key is
    spread over its time blocks (see the module notes).
    """
    history = version_history(base, changes, change_time, key, block_seconds)
    return versions_from_history(records, history, record_time, key, block_seconds)


def versions_from_history(
    records: DataFrame,
    history: DataFrame,
    record_time: str = "timestamp",
    key: str = ATHLETE_KEY,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Pair each record with the rows of a :func:`version_history` current at its time.

    ``history`` may be projected to the columns a job needs (it must keep
    ``key`` and ``valid_from``); its rows are used as they are. Returns the
    record columns plus every other history column except ``version``,
    ``valid_from`` and ``valid_to``, prefixed with ``v_``. A stream job builds
    the history once per dimension snapshot and looks each micro-batch up in it.
    """
    times = (
        history.where(F.col("valid_from").isNotNull())
        .select(key, F.col("valid_from").alias("_t"))
        .distinct()
        .join(records.select(key).where(F.col(key).isNotNull()).distinct(), on=key, how="left_semi")
    )
    tagged = _latest_change_time(records, times, key, record_time, block_seconds)
    version_cols = [c for c in history.columns if c not in (key, "version", "valid_from", "valid_to")]
    renamed = [F.col(c).alias(f"v_{c}") for c in version_cols]
    # Base rows are valid from NULL, which is also what a record without an earlier change has.
    versions = history.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), *renamed)
    current = (F.col(key) == F.col("_key")) & F.col("_v").eqNullSafe(F.col("_from"))
    columns = [key, *(c for c in records.columns if c != key), *(f"v_{c}" for c in version_cols)]
    return tagged.join(versions, on=current, how="inner").select(*columns)


def version_history(
    base: DataFrame,
    changes: DataFrame,
    change_time: str = "changed_at",
    key: str = ATHLETE_KEY,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Every version of every keyed row with the interval in which it was current.

    Returns the ``base`` columns plus ``version``, ``valid_from`` and
    ``valid_to``: the base rows (copies counting) are version 0, valid from the
    start (NULL) until the key's first change; the distinct change rows are
    versions 1, 2, ... in the order of their distinct change times, each valid
    from its change time until the next change time of its key (NULL for the
    latest). Rows sharing a key and change time are tied versions with the same
    number and interval. Rows with a NULL key or change time are left out.

    A record at time ``t`` sees exactly the versions with
    ``valid_from <= t < valid_to`` (NULL bounds open), which is what
    :func:`versions_at` returns.
    """
    feed = changes.where(F.col(key).isNotNull() & F.col(change_time).isNotNull()).dropDuplicates()
    times = feed.select(key, F.col(change_time).alias("_t")).distinct().withColumn(
        "_b", time_block(F.col("_t"), block_seconds)
    )

    per_block = times.groupBy(key, "_b").agg(F.min("_t").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_block = Window.partitionBy(key).orderBy("_b")
    blocks = per_block.select(
        key,
        "_b",
        F.lead("_first").over(by_block).alias("_next_first"),
        F.coalesce(
            F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    in_block = Window.partitionBy(key, "_b").orderBy("_t")
    intervals = (
        times.withColumn("_next", F.lead("_t").over(in_block))
        .withColumn("_pos", F.row_number().over(in_block))
        .join(blocks, on=[key, "_b"], how="inner")
        .select(
            key,
            F.col("_t").alias(change_time),
            (F.col("_before") + F.col("_pos")).cast("bigint").alias("version"),
            F.coalesce("_next", "_next_first").alias("valid_to"),
        )
    )

    cols = [c for c in base.columns if c != change_time]
    changed = feed.join(intervals, on=[key, change_time], how="inner").select(
        *cols, "version", F.col(change_time).alias("valid_from"), "valid_to"
    )
    first = per_block.groupBy(key).agg(F.min("_first").alias("valid_to"))
    original = (
        base.where(F.col(key).isNotNull())
        .join(first, on=key, how="left")
        .select(*cols, F.lit(0).cast("bigint").alias("version"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    )
    return original.unionByName(changed)
