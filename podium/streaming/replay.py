"""Replay of batches that a stream run set aside in its dead-letter table.

A replayed batch keeps its number, and the results table replaces a batch's rows as a whole. So a
replay that stopped after delivering, before it was marked as done, delivers the same rows in the
same place when it is started again, and every record counts once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.schema import GROUP_KEYS, MEASURES
from podium.sources.lake import subfolders
from podium.streaming.jobs import BatchStatsJob
from podium.streaming.sinks import BatchTable

log = logging.getLogger(__name__)


def batches_in(spark: SparkSession, table: BatchTable) -> set[int]:
    """Numbers of the batches that a table holds, from its folders alone."""
    names = [n.partition("=") for n in subfolders(spark, table.path)]
    return {int(value) for column, _, value in names if column == "batch_id"}


def replay_dead_letters(spark: SparkSession, job: BatchStatsJob, dead_letters: BatchTable, done: BatchTable) -> list[int]:
    """Process every batch in ``dead_letters`` that is not marked in ``done``; returns their numbers.

    ``job`` has to raise errors and write to a :class:`~podium.streaming.sinks.BatchTable`. A batch that fails again stays
    unmarked and stops the replay.
    """
    if job.on_error != "raise":
        raise ValueError("a replay has to stop at a batch that fails again")
    waiting = sorted(batches_in(spark, dead_letters) - batches_in(spark, done))
    for batch_id in waiting:
        records = dead_letters.read(spark).where(F.col("batch_id") == batch_id).drop("batch_id")
        job.process(records, batch_id)
        done.write(spark.range(1).select(F.current_timestamp().alias("replayed_at")), batch_id)
        log.info("batch %d is replayed", batch_id)
    return waiting


def totals_with_replays(spark: SparkSession, results: BatchTable, done: BatchTable) -> DataFrame:
    """Extended results merged per group, with ``replayed``: how many joined rows came from replayed batches."""
    count = F.col("total_athletes")
    again = F.col("batch_id").isin(batches_in(spark, done))
    merged = results.read(spark).groupBy(*GROUP_KEYS).agg(
        F.sum(count).alias("total_athletes"),
        F.sum(F.when(again, count).otherwise(0)).alias("replayed"),
        *[(F.sum(F.col(f"avg_{m}") * count) / F.sum(count)).alias(f"avg_{m}") for m in MEASURES],
    )
    return merged
