"""Deduplication: whole rows, by key, and first or last per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal. Partial aggregation absorbs hot rows."""
    return df.dropDuplicates()


def dedup_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole, unchanged row per distinct ``keys`` value; the survivor is arbitrary.

    An empty ``keys`` means whole-row deduplication.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def dedup_keep(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: str = "first") -> DataFrame:
    """Keep the row with the smallest (``first``) or largest (``last``) ``order_by`` per key.

    Built as a grouped ``min_by``/``max_by`` over the whole row, so the work is
    combined map-side before the shuffle: a key holding a large share of the
    rows never lands whole in one task, unlike a ranking window. Among rows
    tied on the order, any one survives. A row with a NULL in ``order_by`` is
    kept only where its key has no other.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    known = [F.col(c).isNull() if keep == "first" else F.col(c).isNotNull() for c in order_by]
    order = F.struct(*known, *order_by)
    pick = F.min_by(row, order) if keep == "first" else F.max_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*").select(*cols)


def row_names(df: DataFrame) -> list[Column]:
    """Short columns that are equal where whole rows are: two 64-bit hashes, and nested columns as they are.

    Two different rows share both hashes with a probability of about 2**-128. Hashing passes over NULLs,
    so each value is preceded by whether it is one.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType))]
    values = [v for c in df.columns if c not in nested for v in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_row_{seed}") for seed in (1, 2)] + [F.col(c) for c in nested]


def dedup_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows before and after whole-row deduplication, and rows removed, per table.

    Both counts come from one aggregation over one read of each table. Rows are only counted, so
    tasks hold a short name of each different row instead of its text.
    """
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*row_names(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
                F.count(F.lit(1)).alias("rows_after"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_before",
                "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def observed_dedup(df: DataFrame, name: str) -> tuple[DataFrame, Observation, Observation]:
    """Deduplicate ``df`` with row counts observed before and after.

    The counts are filled by whichever single action consumes the result (for
    example the write of the silver table), so the report describes exactly the
    read that produced the output.
    """
    before = Observation(f"{name}_before")
    after = Observation(f"{name}_after")
    out = df.observe(before, F.count(F.lit(1)).alias("rows")).dropDuplicates()
    out = out.observe(after, F.count(F.lit(1)).alias("rows"))
    return out, before, after
