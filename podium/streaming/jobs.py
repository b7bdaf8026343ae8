"""Stream jobs that enrich each micro-batch of result messages and deliver group statistics.

Each trigger's records are persisted once and counted once, decoded,
optionally validated, joined to the dimension snapshot and aggregated per
(sport, medal, sex, country_noc). The batch's statistics are persisted and
shared by every sink, then one audit row records what happened. Statistics are
per micro-batch (no state between batches); :func:`podium.operators.stats.merge_partials`
folds them into totals.

Two presets mirror the two jobs this library replaces:

* basic: every decoded record is used, the seven basic columns go to a topic
  keyed by the group values joined with '_' and to the results table; a
  failing sink is logged and does not stop the other;
* extended: records without athlete id or sport are dropped, extremes and a
  per-batch timestamp are added, the topic (key joined with '|') is written
  before the table with up to three attempts each (waits of 2 s and 4 s), and
  a batch whose topic write finally fails is not written to the table.

Failures raise by default, also those of a sink once every sink has been tried,
so Spark does not commit the batch and replays it on restart.
``on_error="continue"`` moves on: a batch that did not reach the results table
has its raw records dead-lettered, and one that only missed the topic keeps an
audit row that says so, from which it can be published again.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from podium.functions.numeric import read_number
from podium.operators.asof import version_history, versions_from_history
from podium.operators.messages import basic_stats_messages, decode_records, extended_stats_messages
from podium.operators.stats import fact_rows, group_sums, stats_from_partials
from podium.schema import ATHLETE_KEY, GROUP_KEYS
from podium.streaming.dimension import DimensionSnapshot
from podium.streaming.sinks import NO_RETRY, BatchTable, Delivery, RetryPolicy, Sink, TopicSink, deliver_in_order, deliver_independently
from podium.sources.topic import Topic
from podium.streaming.state import TotalsTable

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("input_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("output_rows", T.LongType()),
        T.StructField("topic_rows", T.LongType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("topic_attempts", T.IntegerType()),
        T.StructField("topic_ok", T.BooleanType()),
        T.StructField("table_attempts", T.IntegerType()),
        T.StructField("table_ok", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("snapshot_version", T.IntegerType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

# Raw record columns kept in the dead-letter table.
DEAD_LETTER_COLUMNS = ("partition", "offset", "key", "value")


class DeliveryFailed(RuntimeError):
    """A batch that a sink finally did not take; the stream stops and replays it on restart."""


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


@dataclass
class BatchStatsJob:
    """Per-micro-batch enrichment, aggregation and delivery.

    ``sinks`` are written in order (topic first, then table). Every ``totals_every``
    batches the run's totals are logged from the audit table. Hooks let a
    caller transform usable records before aggregation (``before_aggregate``)
    or act after delivery (``after_delivery``), for example to inject faults.
    """

    dimension: DimensionSnapshot
    extended: bool = False
    drop_invalid: bool = False
    sinks: Sequence[Sink] = ()
    ordered: bool = False
    retry: RetryPolicy = NO_RETRY
    audit: BatchTable | None = None
    dead_letter: BatchTable | None = None
    on_error: str = "raise"
    refresh_every: int | None = None
    totals_every: int | None = None
    before_aggregate: Callable[[DataFrame, int], DataFrame] | None = None
    after_delivery: Callable[[int], None] | None = None
    on_batch_start: Callable[[int], None] | None = None
    clock: Callable[[], _dt.datetime] = field(default=utc_now)

    def batch_stats(self, records: DataFrame, as_of: _dt.datetime) -> DataFrame:
        """Group statistics of decoded records joined to the dimension snapshot."""
        partials = fact_rows(records).join(self.dimension.frame(), on="athlete_id", how="inner")
        return stats_from_partials(partials, extended=self.extended, as_of=as_of)

    def _record(self, spark: SparkSession, batch_id: int, row: dict) -> None:
        if self.audit is None:
            return
        values = tuple(row.get(f.name) for f in AUDIT_SCHEMA.fields)
        self.audit.write(spark.createDataFrame([values], AUDIT_SCHEMA), batch_id)
        if self.totals_every and (batch_id + 1) % self.totals_every == 0:
            for total in run_totals(self.audit.read(spark)).collect():
                log.info("run so far: %s", total.asDict())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        started = time.monotonic()
        spark = batch.sparkSession
        raw = batch.persist(StorageLevel.MEMORY_AND_DISK)
        stats, in_table = None, False
        row: dict = {"status": "empty", "input_rows": 0, "valid_rows": 0, "output_rows": 0, "topic_rows": 0,
                     "table_rows": 0, "topic_attempts": 0, "table_attempts": 0, "topic_ok": False, "table_ok": False}
        try:
            if self.on_batch_start is not None:
                self.on_batch_start(batch_id)
            if self.refresh_every and batch_id > 0 and batch_id % self.refresh_every == 0:
                self.dimension.refresh()
            decoded = decode_records(raw)
            counts = decoded.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("valid")).alias("v")).first()
            row["input_rows"], row["valid_rows"] = int(counts["n"]), int(counts["v"])
            usable_rows = row["valid_rows"] if self.drop_invalid else row["input_rows"]
            if usable_rows:
                usable = decoded.where(F.col("valid")) if self.drop_invalid else decoded
                if self.before_aggregate is not None:
                    usable = self.before_aggregate(usable, batch_id)
                stats = self.batch_stats(usable, self.clock()).persist(StorageLevel.MEMORY_AND_DISK)
                row["output_rows"] = stats.count()
            if row["output_rows"]:
                deliver = deliver_in_order if self.ordered else deliver_independently
                results: dict[str, Delivery] = deliver(stats, batch_id, row["output_rows"], self.sinks, self.retry)
                for name, d in results.items():
                    row[f"{name}_rows"], row[f"{name}_attempts"], row[f"{name}_ok"] = d.rows, d.attempts, d.ok
                in_table = any(d.ok for name, d in results.items() if name != "topic")
                failed = [n for n, d in results.items() if not d.ok]
                row["status"] = "failed" if failed else "written"
                if failed:
                    row["error"] = "; ".join(f"{n}: {results[n].error or 'skipped'}" for n in failed)
                    if self.on_error == "raise":
                        raise DeliveryFailed(row["error"])
                    if not in_table and self.dead_letter is not None:
                        self.dead_letter.write(raw.select(*DEAD_LETTER_COLUMNS), batch_id)
                if self.after_delivery is not None:
                    self.after_delivery(batch_id)
        except Exception as exc:
            row["status"], row["error"] = "failed", f"{type(exc).__name__}: {exc}"
            log.error("batch %d failed: %s", batch_id, exc)
            if self.on_error == "raise":
                raise
            # Records whose results are in the table would count twice once they are replayed.
            if not in_table and self.dead_letter is not None:
                self.dead_letter.write(raw.select(*DEAD_LETTER_COLUMNS), batch_id)
        finally:
            row["snapshot_version"] = self.dimension.version
            row["duration_s"] = time.monotonic() - started
            log.info("batch %d: %s in %.2f s (%d in, %d valid, %d groups)", batch_id, row["status"],
                     row["duration_s"], row["input_rows"], row["valid_rows"], row["output_rows"])
            try:
                self._record(spark, batch_id, row)
            finally:
                if stats is not None:
                    stats.unpersist()
                raw.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` defaults to processing everything available, then stopping."""
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        if name:
            writer = writer.queryName(name)
        return writer.start()


def basic_job(
    dimension: DimensionSnapshot,
    output_topic: Topic | None,
    table: Sink | None,
    **options,
) -> BatchStatsJob:
    """The basic job: all decoded records, basic statistics, independent fan-out."""
    sinks: list[Sink] = []
    if output_topic is not None:
        sinks.append(TopicSink(output_topic, lambda df: basic_stats_messages(df, binary=True)))
    if table is not None:
        sinks.append(table)
    return BatchStatsJob(dimension=dimension, extended=False, drop_invalid=False, sinks=sinks, ordered=False, **options)


def extended_job(
    dimension: DimensionSnapshot,
    output_topic: Topic | None,
    table: Sink | None,
    retry: RetryPolicy = RetryPolicy(),
    **options,
) -> BatchStatsJob:
    """The extended job: valid records only, extended statistics, ordered delivery with retries."""
    sinks: list[Sink] = []
    if output_topic is not None:
        sinks.append(TopicSink(output_topic, lambda df: extended_stats_messages(df, binary=True)))
    if table is not None:
        sinks.append(table)
    return BatchStatsJob(dimension=dimension, extended=True, drop_invalid=True, sinks=sinks, ordered=True, retry=retry, **options)


def await_end(query: StreamingQuery, timeout_s: float) -> None:
    """Wait for an available-now query to finish; raise its error, or on timeout."""
    try:
        finished = query.awaitTermination(timeout_s)
    except StreamingQueryException as e:
        raise RuntimeError(f"stream {query.name or query.id} failed: {e}") from e
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def run_totals(audit: DataFrame) -> DataFrame:
    """Batches, records and delivered rows of a run by outcome, from its audit rows."""
    sums = [F.sum(c).alias(c) for c in ("input_rows", "valid_rows", "topic_rows", "table_rows")]
    return audit.groupBy("status").agg(F.count(F.lit(1)).alias("batches"), *sums)


@dataclass
class TotalsJob:
    """Merge each micro-batch's extended group sums into a :class:`TotalsTable`.

    The table always holds totals to date; a replayed batch rewrites its own
    version from the same base, so it is applied at most once.
    """

    dimension: DimensionSnapshot
    totals: TotalsTable
    drop_invalid: bool = False
    clock: Callable[[], _dt.datetime] = field(default=utc_now)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch)
        if self.drop_invalid:
            decoded = decoded.where(F.col("valid"))
        partials = fact_rows(decoded).join(self.dimension.frame(), on="athlete_id", how="inner")
        sums = group_sums(partials, extended=True).withColumn("timestamp", F.lit(self.clock()).cast("timestamp"))
        self.totals.merge(sums, batch_id)

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def history_snapshot(
    load_base: Callable[[], DataFrame],
    load_changes: Callable[[], DataFrame],
    columns: Sequence[str] = ("sex", "height", "weight"),
) -> DimensionSnapshot:
    """A snapshot of the athlete version history, kept to ``columns`` and the validity interval.

    The history (whole change rows deduplicated, intervals found) is built once
    per load and persisted; names, descriptions and other unused text are not.
    """

    def load() -> DataFrame:
        history = version_history(load_base(), load_changes())
        return history.select(ATHLETE_KEY, *columns, "valid_from", "valid_to")

    return DimensionSnapshot(load, partials=lambda df: df)


@dataclass
class VersionedStatsJob:
    """Basic statistics of records enriched with the athlete version valid at each record's time.

    ``history`` holds the athlete version history for the run (see
    :func:`history_snapshot`); :meth:`refresh` releases it before reloading.
    Each batch's statistics go to ``table``.
    """

    history: DimensionSnapshot
    table: BatchTable

    def refresh(self) -> None:
        self.history.refresh()

    def batch_stats(self, records: DataFrame) -> DataFrame:
        pairs = versions_from_history(records, self.history.frame())
        h, w = read_number(F.col("v_height")), read_number(F.col("v_weight"))
        usable = pairs.select("sport", "medal", F.col("v_sex").alias("sex"), "country_noc", h.alias("height"), w.alias("weight"))
        usable = usable.where(F.col("height").isNotNull() & F.col("weight").isNotNull())
        return usable.groupBy(*GROUP_KEYS).agg(
            F.count(F.lit(1)).alias("total_cnt_"), F.avg("height").alias("height_avg_"), F.avg("weight").alias("weight_avg_")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The lookup reads the records several times; their messages are decoded once.
        decoded = decode_records(batch, keep=("timestamp",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.table.write(self.batch_stats(decoded), batch_id)
        finally:
            decoded.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
