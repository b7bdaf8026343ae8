"""Topics: a Kafka topic when broker options are given, else a Parquet log folder.

Both kinds read as the Kafka source's record layout (key, value, topic,
partition, offset, timestamp, timestampType), so every job runs unchanged on
either. The Parquet log serves deployments and tests without a broker: each
write lands in its own sub-folder, and a write tagged with a batch id replaces
that batch's sub-folder, which makes replayed micro-batches idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.schema import TOPIC_SCHEMA

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


@dataclass(frozen=True)
class Topic:
    """A named topic.

    ``kafka`` holds ``kafka.*`` connection options (bootstrap servers, security
    settings); without them ``path`` names the Parquet log folder, written in files
    of at most ``records_per_file`` records where that is given.
    """

    name: str
    path: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 2
    records_per_file: int | None = None

    @property
    def file_options(self) -> dict[str, int]:
        """Writer options for the Parquet log."""
        return {"maxRecordsPerFile": self.records_per_file} if self.records_per_file else {}

    @property
    def on_broker(self) -> bool:
        return bool(self.kafka)

    def __post_init__(self) -> None:
        if not self.kafka and not self.path:
            raise ValueError("a topic needs kafka options or a log folder path")


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record of the topic as a batch, from the earliest offset."""
    if topic.on_broker:
        return (
            spark.read.format("kafka")
            .options(**topic.kafka)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(*TOPIC_COLUMNS)
        )
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(topic.path)


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """The topic as a streaming DataFrame.

    ``max_records_per_trigger`` caps the intake per micro-batch. A Parquet log is read in whole
    files, oldest first, so there it needs a topic with at most that many ``records_per_file``;
    ``max_files_per_trigger`` caps the files instead.
    """
    if topic.on_broker:
        reader = (
            spark.readStream.format("kafka")
            .options(**topic.kafka)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .option("includeHeaders", "false")
        )
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    if max_records_per_trigger:
        if not topic.records_per_file or topic.records_per_file > max_records_per_trigger:
            raise ValueError(f"a log takes {max_records_per_trigger} records a batch only if its files hold no more")
        fitting = max_records_per_trigger // topic.records_per_file
        max_files_per_trigger = min(fitting, max_files_per_trigger or fitting)
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path)


def as_records(messages: DataFrame, topic: Topic) -> DataFrame:
    """Give key/value messages the record layout of ``topic``.

    Partitions follow a hash of the key, like a keyed producer; offsets are
    left to the broker (NULL in a Parquet log); the timestamp is the write time.
    """
    cols = messages.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    return messages.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.pmod(F.hash(key), F.lit(topic.partitions)).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Write key/value messages to the topic.

    On a broker this is a Kafka batch write (at least once). On a Parquet log a
    ``batch_id`` replaces that batch's earlier output, so a replay does not
    publish twice; without one, each call appends a new write.
    """
    if topic.on_broker:
        out = messages.select(
            (F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")).alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
        out.write.format("kafka").options(**topic.kafka).option("topic", topic.name).save()
        return
    part = f"batch-{batch_id}" if batch_id is not None else f"write-{uuid.uuid4().hex}"
    as_records(messages, topic).write.mode("overwrite").options(**topic.file_options).parquet(f"{topic.path.rstrip('/')}/{part}")


def append_records(records: DataFrame, topic: Topic) -> None:
    """Append records that have their partition and offset to the topic's Parquet log, as they are.

    One task writes a partition from its first offset to its last, as a broker would, so that a
    stream, which takes older files first, meets the offsets of each partition in order.
    """
    ordered = records.select(*TOPIC_COLUMNS).repartition("partition").sortWithinPartitions("partition", "offset")
    ordered.write.options(**topic.file_options).parquet(f"{topic.path.rstrip('/')}/write-{uuid.uuid4().hex}")
