"""Mix document sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over a source come first; what is left of its
budget goes to a weighted random part of its documents. A document's key is an exponential
variate divided by its quality weight (Efraimidis and Spirakis), so the documents in key order
are a weighted sample of any length, and the budget decides where the sample ends.

No source is sorted as a whole: sizes are first summed by (source, slice of the key range),
which finds the slice where the budget runs out, and only that slice is put in order. A source
that holds a third of all rows is spread over all slices. Keys are derived from the document id,
so reruns choose the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.storage import stored
from podium.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
KEY_SLICES = 1024
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A quality weight from 0.1 to 1: the share of a text that is not digits or symbols."""
    noise = F.length(text) - F.length(F.translate(text, "0123456789#*$%&|<>=+/\\_{}[]@~^", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - noise / F.greatest(F.length(text), F.lit(1)), F.lit(0.1)))


def sampling_key(row_id: Column, weight: Column, seed: int) -> Column:
    """An exponential variate over ``weight``, fixed by the id; the smallest keys are drawn first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_id.cast("string"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size), one row per source.

    Sources in order of their name, NULL last, take ``weights`` in turn and share
    ``total_share`` of all sizes. No target exceeds ``max_repeats`` times its source; the excess
    is shared by weight among the others until none is above. ``total_share`` must not exceed
    ``max_repeats``.
    """
    if total_share > max_repeats:
        raise ValueError("total_share cannot be reached without exceeding max_repeats")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    # The level rises until a source is full; sources fill in order of their room per weight.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * max_repeats
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levelled = weighed.withColumn(
        "level", (F.sum("source_size").over(everything) * F.lit(total_share) - full_before) / open_weight
    ).withColumn("full", F.col("level") * F.col("weight") >= F.col("source_size") * max_repeats)
    # Counting sources with room as full only lowers the level, so the first one's is the highest.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("source_size") * F.lit(max_repeats)).otherwise(level * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def _at_or_before(key: Column, row_id: Column, cut: str) -> Column:
    return F.coalesce(F.struct(key.alias("key"), row_id.alias("id")) <= F.col(cut), F.lit(False))


def _cut_slices(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the slice in which its budget runs out and the words in the slices before it."""
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    reached = sums.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    budget = F.col("b.budget")
    return (
        reached.alias("r")
        .join(budgets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")))
        .where((F.col("before") <= budget) & (F.col("before") + F.col("words") > budget))
        .select("b.*", F.col("slice").alias("cut_slice"), "before")
    )


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document: id, size, source_size, target, taken, copies.

    Sizes are words and ``taken`` is ``copies`` times the size. The last place in a source's
    sample goes to the remaining document that fills its budget best, so a source misses its
    target by little. A NULL text has size 0; documents without words come with every whole pass.
    Repeated rows count as documents of their own; rows with equal ids are taken alike.
    """
    spark = docs.sparkSession
    text, row_id = F.col(text_column), F.col(id_column)
    rows = docs.select(
        row_id.alias("id"),
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        sampling_key(row_id, letter_share(text), seed).alias("key"),
    ).withColumn(
        # Steps of the key range that hold about equal numbers of documents.
        "slice", F.least(F.floor(F.lit(KEY_SLICES) * (1 - F.exp(-F.col("key")))), F.lit(KEY_SLICES - 1)).cast("int")
    )
    rows = stored(rows, "mix-rows")
    targets = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeats
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    budgets = stored(
        targets.withColumn("passes", passes).withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")),
        "mix-budgets",
    )
    cuts = stored(_cut_slices(rows, budgets), "mix-cuts")

    in_order = Window.partitionBy("r.source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_source = F.col("r.source").eqNullSafe(F.col("c.source"))
    edge = (
        rows.alias("r")
        .join(cuts.alias("c"), of_source & (F.col("slice") == F.col("cut_slice")))
        .withColumn("reached", F.col("before") + F.sum("size").over(in_order))
        .where(F.col("reached") <= F.col("budget"))
        .groupBy("r.source")
        .agg(F.max(F.struct("key", "id")).alias("cut"), F.max("reached").alias("reached"))
    )
    filled = stored(
        cuts.alias("c")
        .join(edge.alias("e"), F.col("c.source").eqNullSafe(F.col("e.source")), "left")
        .select("c.source", "cut_slice", "cut", (F.col("budget") - F.coalesce("reached", "before")).alias("gap")),
        "mix-filled",
    )
    sampled = (F.col("slice") < F.col("cut_slice")) | (
        (F.col("slice") == F.col("cut_slice")) & _at_or_before(F.col("key"), F.col("id"), "cut")
    )
    miss = F.abs(F.col("gap") - F.col("size"))
    last = (
        rows.alias("r")
        .join(filled.alias("c"), of_source)
        .where(~sampled & (miss < F.col("gap")))
        .groupBy("r.source")
        .agg(F.min(F.struct(miss.alias("miss"), "key", "id")).alias("last"))
        .select("source", F.col("last.id").alias("last_id"))
    )
    plan = stored(
        budgets.alias("b")
        .join(filled.alias("f"), F.col("b.source").eqNullSafe(F.col("f.source")), "left")
        .join(last.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left")
        .select("b.source", "source_size", "target", "passes", "cut_slice", "cut", "last_id"),
        "mix-plan",
    )
    copies = (
        F.col("passes")
        + F.coalesce(sampled, F.lit(False)).cast("long")
        + F.coalesce(F.col("id") == F.col("last_id"), F.lit(False)).cast("long")
    )
    return (
        rows.alias("r")
        .join(plan.alias("c"), of_source)
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
        )
    )


def take_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each row as often as :func:`mix_documents` takes it, columns unchanged."""
    plan = mix_documents(docs, id_column, **options).select(F.col(id_column).alias("__mix_id"), "copies").distinct()
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    matched = docs.alias("d").join(plan, docs[id_column].eqNullSafe(F.col("__mix_id"))).where("copies > 0")
    return matched.select("d.*", times.alias("__mix_copy")).drop("__mix_copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table mixed to the default source weights."""
    return mix_documents(read_table(spark, folder, "documents"))
