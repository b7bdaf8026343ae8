"""Profiles and audits of tables and topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block when finding records stamped earlier than a predecessor:
# running maxima are computed inside blocks in parallel and joined with the
# maximum of all earlier blocks.
OFFSET_BLOCK = 1 << 16


def show_table(name: str, df: DataFrame, rows: int = 5) -> None:
    """Print a table's column types and its first ``rows`` rows."""
    print(f"{name}:")
    df.printSchema()
    df.show(rows)


def table_profile(tables: Mapping[str, DataFrame], preview_rows: int = 5, show: bool = True) -> DataFrame:
    """Row count, column count and emptiness per table, each counted in one scan.

    With ``show`` the schema and up to ``preview_rows`` rows of each table are printed.
    """
    parts = []
    for name, df in tables.items():
        if show:
            show_table(name, df, preview_rows)
        n_cols = len(df.columns)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(n_cols).cast("int").alias("column_count"),
                (F.col("row_count") == 0).alias("is_empty"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_offset_report(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per (topic, partition): record count, offset range and gaps, time range,
    records stamped earlier than some lower offset, and repeated (key, value) payloads.

    No step sorts a whole partition in one task: the running maximum of earlier
    timestamps is split into offset blocks.
    """
    tp = ["topic", "partition"]
    m = messages.select(*tp, "offset", "timestamp", "key", "value")
    base = m.groupBy(*tp).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )

    blocked = m.select(*tp, "offset", "timestamp", F.floor(F.col("offset") / F.lit(block)).alias("_block"))
    block_max = blocked.groupBy(*tp, "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy(*tp).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*tp, "_block", F.max("_bmax").over(earlier_blocks).alias("_prior"))
    earlier_rows = Window.partitionBy(*tp, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    late = (
        blocked.withColumn("_run", F.max("timestamp").over(earlier_rows))
        .join(prior, on=[*tp, "_block"], how="inner")
        .where(F.col("timestamp") < F.greatest("_run", "_prior"))
        .groupBy(*tp)
        .agg(F.count(F.lit(1)).alias("late_records"))
    )

    repeated = (
        m.groupBy(*tp, "key", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*tp)
        .agg(F.sum(F.col("_n") - 1).alias("repeated_payloads"))
    )

    return (
        base.join(late, on=tp, how="left")
        .join(repeated, on=tp, how="left")
        .select(
            *tp,
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
            "min_ts",
            "max_ts",
            F.coalesce("late_records", F.lit(0)).cast("bigint").alias("late_records"),
            F.coalesce("repeated_payloads", F.lit(0)).cast("bigint").alias("repeated_payloads"),
        )
    )
