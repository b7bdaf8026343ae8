"""Destinations for each micro-batch's output, and delivery policies.

A sink writes one batch's rows and is given the batch id, so sinks that can
(Parquet tables, Parquet topic logs) replace that batch's earlier output and
make a replayed batch idempotent. Broker topics and JDBC tables are
at-least-once; readers deduplicate on batch id plus the group key.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources.jdbc import append_jdbc
from podium.sources.topic import Topic, publish

log = logging.getLogger(__name__)


class Sink:
    """Writes one micro-batch's rows."""

    name = "sink"

    def write(self, df: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class TopicSink(Sink):
    """Publishes rows as messages built by ``encode`` (DataFrame -> key/value)."""

    def __init__(self, topic: Topic, encode: Callable[[DataFrame], DataFrame], name: str = "topic") -> None:
        self.topic, self.encode, self.name = topic, encode, name

    def write(self, df: DataFrame, batch_id: int) -> None:
        publish(self.encode(df), self.topic, batch_id)


class BatchTable(Sink):
    """Parquet table partitioned by ``batch_id``; each write replaces only its own batch."""

    def __init__(self, path: str, name: str = "table") -> None:
        self.path, self.name = path, name

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, spark) -> DataFrame:
        df = spark.read.parquet(self.path)
        cols = ["batch_id"] + [c for c in df.columns if c != "batch_id"]
        return df.withColumn("batch_id", F.col("batch_id").cast("bigint")).select(*cols)

    def read_as(self, spark, schema: str) -> DataFrame:
        """The table under a declared schema, which also reads one that has no rows yet."""
        return spark.read.schema(schema).parquet(self.path)


class JdbcTable(Sink):
    """Appends each batch, tagged with its batch id, to a database table."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None, name: str = "table") -> None:
        self.url, self.table, self.properties, self.name = url, table, properties or {}, name

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *df.columns)
        append_jdbc(out, self.url, self.table, self.properties)


@dataclass(frozen=True)
class RetryPolicy:
    """Up to ``attempts`` tries; ``waits[i]`` seconds after the (i+1)-th failure."""

    attempts: int = 3
    waits: tuple[float, ...] = (2.0, 4.0)
    sleep: Callable[[float], None] = field(default=time.sleep, compare=False)


NO_RETRY = RetryPolicy(attempts=1, waits=())


@dataclass
class Delivery:
    """Outcome of delivering one batch to one sink."""

    attempts: int = 0
    ok: bool = False
    rows: int = 0
    error: str | None = None


def write_with_retry(sink: Sink, df: DataFrame, batch_id: int, rows: int, policy: RetryPolicy) -> Delivery:
    """Write to ``sink`` with ``policy``; never raises, reports the outcome."""
    result = Delivery()
    for attempt in range(1, policy.attempts + 1):
        result.attempts = attempt
        try:
            sink.write(df, batch_id)
            result.ok, result.rows, result.error = True, rows, None
            return result
        except Exception as exc:
            result.error = f"{type(exc).__name__}: {exc}"
            log.warning("batch %d: %s write attempt %d/%d failed: %s", batch_id, sink.name, attempt, policy.attempts, exc)
            if attempt < policy.attempts:
                policy.sleep(policy.waits[min(attempt - 1, len(policy.waits) - 1)] if policy.waits else 0.0)
    return result


def deliver_independently(df: DataFrame, batch_id: int, rows: int, sinks: Sequence[Sink], policy: RetryPolicy = NO_RETRY) -> dict[str, Delivery]:
    """Write to every sink in order; a failing sink does not stop the others."""
    return {s.name: write_with_retry(s, df, batch_id, rows, policy) for s in sinks}


def deliver_in_order(df: DataFrame, batch_id: int, rows: int, sinks: Sequence[Sink], policy: RetryPolicy = RetryPolicy()) -> dict[str, Delivery]:
    """Write to the sinks in order; once one finally fails, later sinks are skipped."""
    out: dict[str, Delivery] = {}
    failed = False
    for s in sinks:
        if failed:
            out[s.name] = Delivery()
            continue
        out[s.name] = write_with_retry(s, df, batch_id, rows, policy)
        failed = not out[s.name].ok
    return out
