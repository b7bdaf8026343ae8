"""Results that wait until their athlete has measures.

Statistics drop a result whose athlete has no usable height and weight. This job holds such results
instead and passes each on once, as soon as the athlete feed has delivered measures. Results and
athlete changes are two streams; either may run ahead of the other by any time.

For each athlete one time is remembered, that of the first usable change. It tells both whether a
result had to wait and until when, so neither stream is kept and no key's rows are paired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import decode_payload, is_json_object
from podium.functions.numeric import read_number
from podium.schema import MEASURES
from podium.streaming.sinks import BatchTable
from podium.streaming.state import VersionedTable

POSITION = ("topic", "partition", "offset")
_ARRIVED = "topic string, partition int, offset bigint, athlete_id bigint, held_at timestamp, batch_id bigint"


def with_measures(athletes: DataFrame) -> DataFrame:
    """Rows with an athlete id whose height and weight both read as numbers."""
    known = [read_number(m, "float").isNotNull() for m in MEASURES]
    return athletes.where(F.col("athlete_id").isNotNull() & known[0] & known[1])


def arrivals(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Both streams as one: results by their position in the topic, usable athlete changes without one.

    Records that state no 32-bit athlete number are left out.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    athlete = F.when(is_json_object(text), decode_payload(text)["athlete_id"]).cast("bigint")
    results = records.select(*POSITION, athlete.alias("athlete_id"), F.col("timestamp").alias("at"), F.lit(True).alias("is_result"))
    measured = with_measures(changes).select(
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("athlete_id").cast("bigint"),
        F.col("changed_at").alias("at"),
        F.lit(False).alias("is_result"),
    )
    return results.where("athlete_id IS NOT NULL").unionByName(measured.where("at IS NOT NULL"))


@dataclass
class WaitingResultsJob:
    """Holds results of athletes without measures and passes each on once to ``released``.

    ``measured`` has the athlete_id of every athlete whose measures were known from the start; their
    results never wait and are not passed through here. ``held`` logs what arrived for all others.
    A replayed batch writes its own output again and changes nothing.
    """

    measured: DataFrame
    held: BatchTable
    released: BatchTable
    waiting: VersionedTable
    first_changes: VersionedTable

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        batch = batch.persist()
        try:
            changes = batch.where("NOT is_result").select("athlete_id", F.col("at").alias("first_change"))
            earlier = self.first_changes.before(batch_id)
            if earlier is not None:
                changes = changes.unionByName(earlier)
            self.first_changes.write(changes.groupBy("athlete_id").agg(F.min("first_change").alias("first_change")), batch_id)

            results = batch.where("is_result").select(*POSITION, "athlete_id", F.col("at").alias("held_at"))
            self.held.write(results.join(self.measured.select("athlete_id").distinct(), "athlete_id", "left_anti"), batch_id)
            waiting = self.held.read_as(batch.sparkSession, _ARRIVED).where(F.col("batch_id") == batch_id).drop("batch_id")
            before = self.waiting.before(batch_id)
            if before is not None:
                waiting = waiting.unionByName(before)
            judged = waiting.join(self.first_changes.before(batch_id + 1), "athlete_id", "left").persist()
            try:
                self.released.write(judged.where("first_change IS NOT NULL").drop("first_change"), batch_id)
                self.waiting.write(judged.where("first_change IS NULL").drop("first_change"), batch_id)
            finally:
                judged.unpersist()
        finally:
            batch.unpersist()

    def report(self) -> DataFrame:
        """Every result that had to wait, with the time from which its athlete had measures; NULL while it waits.

        A late change may show that measures were there at the result's time. It then did not have to wait
        and is left out, though it was passed on only when that change arrived.
        """
        spark = self.measured.sparkSession
        first = self.first_changes.before()
        held = self.held.read_as(spark, _ARRIVED)
        if first is None:
            return held.select(*POSITION, "athlete_id", "held_at", F.lit(None).cast("timestamp").alias("released_at"))
        return (
            held.join(first, "athlete_id", "left")
            .where("first_change IS NULL OR first_change > held_at")
            .select(*POSITION, "athlete_id", "held_at", F.col("first_change").alias("released_at"))
        )

    def start(self, records: DataFrame, changes: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Run over both streams; all that is available by default."""
        writer = arrivals(records, changes).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
