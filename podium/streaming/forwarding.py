"""Forwarding of a topic without records that are republished within a day.

A record is dropped if an equal one (same key, same value) is at most ``span`` older, even if that
one was dropped too. Records are judged by their time, not by when they arrive, so each waits until
no earlier one is expected any more. What is remembered are the waiting records and, for each different
record of the last ``span``, when it was last seen. That depends on how much arrives in a day, not on how long the job runs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.sources.topic import TOPIC_COLUMNS
from podium.streaming.sinks import BatchTable
from podium.streaming.state import VersionedTable

ORDER = ("timestamp", "partition", "offset")


@dataclass
class ForwardOnceJob:
    """Writes each micro-batch's forwarded records to ``out``, unchanged.

    ``lateness`` is how much older than the newest record a new one may be. One that comes later still is
    judged by what is remembered then, and forwarded in doubt.
    """

    out: BatchTable
    memory: VersionedTable
    span: _dt.timedelta = _dt.timedelta(hours=24)
    lateness: _dt.timedelta = _dt.timedelta(hours=12)

    def _judged(self, records: DataFrame) -> DataFrame:
        """Records with ``repeated``: whether an equal one precedes them within the span."""
        equal = Window.partitionBy("key_hash", "value_hash").orderBy(*ORDER)
        last = F.lag("timestamp").over(equal)
        following = F.lead("timestamp").over(equal)
        return records.select("*", F.coalesce(F.col("timestamp") <= last + F.lit(self.span), F.lit(False)).alias("repeated"), following.alias("next"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        hashes = [F.sha2(c, 256).alias(f"{c}_hash") for c in ("key", "value")]
        records = batch.select(*TOPIC_COLUMNS, *hashes, F.lit(True).alias("waits"))
        remembered = self.memory.before(batch_id)
        if remembered is not None:
            records = remembered.unionByName(records)
        records = records.persist()
        try:
            newest = records.agg(F.max("timestamp")).first()[0]
            if newest is None:
                return
            settled = F.lit(newest) - F.lit(self.lateness)
            judged = self._judged(records)
            due = F.col("waits") & (F.col("timestamp") <= settled)
            self.out.write(judged.where(due & ~F.col("repeated")).select(*TOPIC_COLUMNS), batch_id)
            self.memory.write(self._still_needed(judged, settled), batch_id)
        finally:
            records.unpersist()

    def _still_needed(self, judged: DataFrame, settled: Column) -> DataFrame:
        """Waiting records, and of settled ones the last of its kind, without its content, while it can still matter."""
        waits = F.col("waits") & (F.col("timestamp") > settled)
        last = (F.col("next").isNull() | (F.col("next") > settled)) & (F.col("timestamp") > settled - F.lit(self.span))
        content = [F.when(waits, F.col(c)).alias(c) if c in ("key", "value") else F.col(c) for c in TOPIC_COLUMNS]
        return judged.where(waits | last).select(*content, "key_hash", "value_hash", waits.alias("waits"))

    def waiting(self) -> DataFrame | None:
        """Records that will be forwarded if no earlier one arrives any more; None before the first batch."""
        remembered = self.memory.before()
        return None if remembered is None else self._judged(remembered).where("waits AND NOT repeated").select(*TOPIC_COLUMNS)

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
