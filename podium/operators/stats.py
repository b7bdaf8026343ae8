"""Enrichment of result facts with the athlete dimension, and group statistics.

The prepared dimension is reduced to one row per athlete and sex before the join on
``athlete_id``; facts are joined as they are. So

* repeated dimension rows multiply counts arithmetically (``_n * _m``) instead
  of multiplying rows;
* partial aggregation after the join shrinks the one shuffle that all facts need,
  also for an athlete or group that holds a large share of them.

Distinct athletes are counted from facts that are reduced per athlete as well.

Whether the join is broadcast is left to adaptive execution, which decides on
the measured size of the shuffled dimension partials.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.schema import ATHLETE_KEY, GROUP_KEYS, MEASURES

FACT_GROUP = ("sport", "medal", "country_noc")
DIMENSION_GROUP = ("sex",)

# Output names of the basic statistics.
BASIC_NAMES = {"count": "total_cnt_", "avg_height": "height_avg_", "avg_weight": "weight_avg_"}

# Output names of the extended statistics.
EXTENDED_NAMES = {
    "count": "total_athletes",
    "avg_height": "avg_height",
    "avg_weight": "avg_weight",
    "min_height": "min_height",
    "max_height": "max_height",
    "min_weight": "min_weight",
    "max_weight": "max_weight",
}

# Log2 of the register count of the distinct-count sketch; 2^14 registers give
# a relative standard error well under 1%.
SKETCH_LG_K = 14


def stamp(as_of: _dt.datetime | str | None) -> Column:
    """One processing-time value for a whole run or batch.

    ``None`` uses the query's current timestamp, which Spark evaluates once per query.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def enrich(facts: DataFrame, dim: DataFrame, key: str = ATHLETE_KEY) -> DataFrame:
    """Inner-join facts to the dimension on ``key``; the fact's clashing columns win.

    Every matching dimension row yields a row; NULL keys never match. The
    dimension's copies of columns the facts also have (``country_noc``) are
    dropped before the join, so the fact's value is kept even when NULL.
    """
    overlap = [c for c in dim.columns if c in facts.columns and c != key]
    return facts.join(dim.drop(*overlap), on=key, how="inner")


def fact_partials(facts: DataFrame, group: Sequence[str] = FACT_GROUP, key: str = ATHLETE_KEY) -> DataFrame:
    """Facts reduced to (key, group) with a row count ``_n``; NULL keys are dropped."""
    return facts.where(F.col(key).isNotNull()).groupBy(key, *group).agg(F.count(F.lit(1)).alias("_n"))


def fact_rows(facts: DataFrame, group: Sequence[str] = FACT_GROUP, key: str = ATHLETE_KEY) -> DataFrame:
    """Facts as they are, shaped like :func:`fact_partials`; NULL keys are dropped.

    Joining these needs no shuffle of its own where the dimension is broadcast, and partial
    aggregation after the join shrinks them as well.
    """
    return facts.where(F.col(key).isNotNull()).select(key, *group, F.lit(1).cast("bigint").alias("_n"))


def dimension_partials(
    dim: DataFrame,
    group: Sequence[str] = DIMENSION_GROUP,
    measures: Sequence[str] = MEASURES,
    key: str = ATHLETE_KEY,
) -> DataFrame:
    """Prepared dimension reduced to (key, group): row count, sum, min and max per measure."""
    aggs = [F.count(F.lit(1)).alias("_m")]
    for m in measures:
        aggs += [
            F.sum(F.col(m).cast("double")).alias(f"_sum_{m}"),
            F.min(m).alias(f"_min_{m}"),
            F.max(m).alias(f"_max_{m}"),
        ]
    return dim.where(F.col(key).isNotNull()).groupBy(key, *group).agg(*aggs)


def joined_partials(
    facts: DataFrame,
    dim: DataFrame,
    key: str = ATHLETE_KEY,
    fact_group: Sequence[str] = FACT_GROUP,
) -> DataFrame:
    """Join of fact and dimension partials: one row per athlete and full group.

    ``facts`` holds at least ``key`` and the ``fact_group`` columns; ``dim`` is
    the prepared dimension (both measures non-NULL).
    """
    return fact_partials(facts, fact_group, key).join(dimension_partials(dim, key=key), on=key, how="inner")


def group_sums(partials: DataFrame, extended: bool = True, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Per group: ``count``, measure sums ``_sum_<m>`` and, if ``extended``, ``min_<m>``/``max_<m>``.

    Sums (not means) are what totals kept across batches add up exactly.
    """
    aggs = [F.sum(F.col("_n") * F.col("_m")).alias("count")]
    for m in MEASURES:
        aggs.append(F.sum(F.col("_n") * F.col(f"_sum_{m}")).alias(f"_sum_{m}"))
        if extended:
            aggs += [F.min(f"_min_{m}").alias(f"min_{m}"), F.max(f"_max_{m}").alias(f"max_{m}")]
    return partials.groupBy(*keys).agg(*aggs)


def add_sums(sums: DataFrame, extended: bool = True, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Fold several :func:`group_sums` results (for example one per batch) into one."""
    aggs = [F.sum("count").alias("count")] + [F.sum(f"_sum_{m}").alias(f"_sum_{m}") for m in MEASURES]
    if extended:
        for m in MEASURES:
            aggs += [F.min(f"min_{m}").alias(f"min_{m}"), F.max(f"max_{m}").alias(f"max_{m}")]
    if "timestamp" in sums.columns:
        aggs.append(F.max("timestamp").alias("timestamp"))
    return sums.groupBy(*keys).agg(*aggs)


def finish_sums(
    sums: DataFrame,
    extended: bool = True,
    as_of: _dt.datetime | str | None = None,
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """Named statistics from :func:`group_sums` output."""
    names = EXTENDED_NAMES if extended else BASIC_NAMES
    out = [F.col(k) for k in keys] + [F.col("count").alias(names["count"])]
    out += [F.try_divide(F.col(f"_sum_{m}"), F.col("count")).alias(names[f"avg_{m}"]) for m in MEASURES]
    if extended:
        for m in MEASURES:
            out += [F.col(f"min_{m}").alias(names[f"min_{m}"]), F.col(f"max_{m}").alias(names[f"max_{m}"])]
        if as_of is None and "timestamp" in sums.columns:
            out.append(F.col("timestamp"))
        else:
            out.append(stamp(as_of).alias("timestamp"))
    return sums.select(*out)


def stats_from_partials(
    partials: DataFrame,
    extended: bool = True,
    as_of: _dt.datetime | str | None = None,
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """Group statistics from joined partials.

    Counts are participations (joined rows), means are weighted by them, and
    extremes keep the measure type (NaN ranks above every number).
    """
    return finish_sums(group_sums(partials, extended, keys), extended, as_of, keys)


def group_stats(
    facts: DataFrame,
    dim: DataFrame,
    extended: bool = True,
    as_of: _dt.datetime | str | None = None,
    pre_aggregate: bool = True,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Statistics per (sport, medal, sex, country_noc) of facts joined to a prepared dimension.

    ``extra_keys`` are further fact columns (such as the games edition) put in
    front of the group key. ``pre_aggregate=False`` joins row by row before
    grouping, which suits a small micro-batch against a broadcast dimension.
    """
    keys = (*extra_keys, *GROUP_KEYS)
    if pre_aggregate:
        rows = fact_rows(facts, (*extra_keys, *FACT_GROUP))
        partials = rows.join(dimension_partials(dim), on=ATHLETE_KEY, how="inner")
        return stats_from_partials(partials, extended, as_of, keys)
    joined = enrich(facts, dim)
    names = EXTENDED_NAMES if extended else BASIC_NAMES
    aggs = [F.count(F.lit(1)).alias(names["count"])]
    aggs += [F.avg(m).alias(names[f"avg_{m}"]) for m in MEASURES]
    if extended:
        for m in MEASURES:
            aggs += [F.min(m).alias(names[f"min_{m}"]), F.max(m).alias(names[f"max_{m}"])]
    out = joined.groupBy(*keys).agg(*aggs)
    if extended:
        out = out.withColumn("timestamp", stamp(as_of))
    return out


def merge_partials(
    partials: DataFrame,
    extended: bool = True,
    as_of: _dt.datetime | str | None = None,
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """Fold per-batch statistics into totals.

    Counts are summed, means re-weighted by count, minima and maxima widened;
    a group present in one batch only passes through unchanged. With
    ``as_of=None`` and extended statistics the latest batch timestamp is kept.
    """
    names = EXTENDED_NAMES if extended else BASIC_NAMES
    cnt = F.col(names["count"])
    aggs = [F.sum(cnt).alias("_cnt")]
    aggs += [F.sum(F.col(names[f"avg_{m}"]) * cnt).alias(f"_s_{m}") for m in MEASURES]
    if extended:
        for m in MEASURES:
            aggs += [F.min(names[f"min_{m}"]).alias(f"_lo_{m}"), F.max(names[f"max_{m}"]).alias(f"_hi_{m}")]
        if "timestamp" in partials.columns:
            aggs.append(F.max("timestamp").alias("_ts"))
    g = partials.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("_cnt").cast("bigint").alias(names["count"])]
    out += [F.try_divide(F.col(f"_s_{m}"), F.col("_cnt")).alias(names[f"avg_{m}"]) for m in MEASURES]
    if extended:
        for m in MEASURES:
            out += [F.col(f"_lo_{m}").alias(names[f"min_{m}"]), F.col(f"_hi_{m}").alias(names[f"max_{m}"])]
        if as_of is None and "timestamp" in partials.columns:
            out.append(F.col("_ts").alias("timestamp"))
        else:
            out.append(stamp(as_of).alias("timestamp"))
    return g.select(*out)


def distinct_athletes(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Participations and exact distinct athletes per group.

    Joined partials are unique per athlete within a group, so the distinct
    count needs no distinct aggregate and no extra shuffle.
    """
    p = joined_partials(facts, dim)
    return p.groupBy(*GROUP_KEYS).agg(
        F.sum(F.col("_n") * F.col("_m")).alias("participations"),
        F.count(F.lit(1)).alias("athletes"),
    )


def approx_distinct_athletes(facts: DataFrame, dim: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Participations and a sketch estimate of distinct athletes per group.

    Each group keeps a fixed-size HLL sketch (mergeable across partitions and
    runs) instead of a set of ids, filled straight from the joined rows.
    """
    p = fact_rows(facts).join(dimension_partials(dim), on=ATHLETE_KEY, how="inner")
    return p.groupBy(*GROUP_KEYS).agg(
        F.sum(F.col("_n") * F.col("_m")).alias("participations"),
        F.hll_sketch_estimate(F.hll_sketch_agg(ATHLETE_KEY, lg_k)).cast("bigint").alias("athletes_est"),
    )


def reconcile(stream_stats: DataFrame, batch_stats: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Compare per-batch extended statistics of a stream run with a one-shot aggregate.

    The stream rows are merged per group (counts summed, extremes widened) and
    full-outer-joined to the batch rows on NULL-safe keys. ``count_diff`` is
    stream minus batch; ``extremes_equal`` is true when all four extremes agree
    (false when a side is missing).
    """
    names = EXTENDED_NAMES
    s = stream_stats.groupBy(*keys).agg(
        F.sum(names["count"]).alias("stream_count"),
        *[F.min(names[f"min_{m}"]).alias(f"s_min_{m}") for m in MEASURES],
        *[F.max(names[f"max_{m}"]).alias(f"s_max_{m}") for m in MEASURES],
    )
    b = batch_stats.select(
        *[F.col(k).alias(f"b_{k}") for k in keys],
        F.col(names["count"]).alias("batch_count"),
        *[F.col(names[f"min_{m}"]).alias(f"b_min_{m}") for m in MEASURES],
        *[F.col(names[f"max_{m}"]).alias(f"b_max_{m}") for m in MEASURES],
    )
    cond = None
    for k in keys:
        c = s[k].eqNullSafe(b[f"b_{k}"])
        cond = c if cond is None else cond & c
    j = s.join(b, on=cond, how="full_outer")
    present = F.col("stream_count").isNotNull() & F.col("batch_count").isNotNull()
    same = present
    for m in MEASURES:
        same = same & F.col(f"s_min_{m}").eqNullSafe(F.col(f"b_min_{m}")) & F.col(f"s_max_{m}").eqNullSafe(F.col(f"b_max_{m}"))
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"b_{k}")).alias(k) for k in keys],
        F.coalesce("stream_count", F.lit(0)).cast("bigint").alias("stream_count"),
        F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count"),
        (F.coalesce("stream_count", F.lit(0)) - F.coalesce("batch_count", F.lit(0))).cast("bigint").alias("count_diff"),
        same.alias("extremes_equal"),
    )
