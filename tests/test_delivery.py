"""What becomes of a batch that a sink does not take, and small operators on odd values."""

import pytest
from pyspark.sql import functions as F

from podium.functions.numeric import read_number
from podium.operators.cleaning import prepare_dimension
from podium.operators.dedup import dedup_keep
from podium.sources.tables import read_table
from podium.sources.topic import Topic, publish, read_topic, stream_topic
from podium.streaming.dimension import DimensionSnapshot
from podium.streaming.jobs import await_end, basic_job
from podium.streaming.sinks import BatchTable, Sink


class Closed(Sink):
    """A table that takes nothing."""

    name = "table"

    def write(self, df, batch_id):
        raise OSError("closed")


@pytest.fixture
def stream(spark, small_tables, tmp_path):
    """(run, input rows): ``run`` streams one file of messages to a sink, always from the same checkpoint."""
    records = read_table(spark, small_tables, "result_messages").coalesce(1)
    records.write.parquet(f"{tmp_path}/in")
    bio = read_table(spark, small_tables, "athlete_bio")

    def run(sink, **options):
        job = basic_job(DimensionSnapshot(lambda: prepare_dimension(bio)), None, sink, **options)
        await_end(job.start(stream_topic(spark, Topic("in", path=f"{tmp_path}/in")), f"{tmp_path}/checkpoint"), 300)

    return run, records.count()


def test_a_failed_delivery_is_replayed(spark, stream, tmp_path):
    run, _ = stream
    with pytest.raises(RuntimeError, match="closed"):
        run(Closed())
    table = BatchTable(f"{tmp_path}/results")
    run(table)
    assert table.read(spark).count() > 0


def test_a_failed_delivery_is_dead_lettered_when_the_stream_goes_on(spark, stream, tmp_path):
    run, n = stream
    dead = BatchTable(f"{tmp_path}/dead")
    run(Closed(), on_error="continue", dead_letter=dead)
    letters = dead.read(spark)
    assert letters.count() == letters.select("partition", "offset").distinct().count() == n


def test_a_topic_with_mixed_writes_can_be_streamed(spark, tmp_path):
    topic = Topic("t", path=f"{tmp_path}/t")
    messages = spark.createDataFrame([("k", "v")], "key string, value string")
    publish(messages, topic)
    publish(messages, topic, batch_id=3)
    publish(messages, topic, batch_id=3)
    out = BatchTable(f"{tmp_path}/out")
    records = stream_topic(spark, topic).writeStream.foreachBatch(out.write).trigger(availableNow=True)
    await_end(records.option("checkpointLocation", f"{tmp_path}/c").start(), 300)
    assert out.read(spark).count() == read_topic(spark, topic).count() == 2


def test_numbers_are_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([("\t81\n",), (" 7.5 ",), ("8 1",)], "x string")
    assert [r[0] for r in rows.select(read_number("x")).collect()] == [81.0, 7.5, None]


def test_keep_prefers_rows_with_a_known_order(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (2, 5, "c"), (2, 6, "d")], "k int, o int, v string")
    for keep, want in (("first", {1: "a", 2: "c"}), ("last", {1: "a", 2: "d"})):
        assert {r.k: r.v for r in dedup_keep(rows, ["k"], ["o"], keep).collect()} == want
    assert dedup_keep(rows, ["k"], ["o"]).where(F.col("k").isNull()).count() == 0


def test_delivered_results_are_not_dead_lettered_after_a_later_error(spark, stream, tmp_path):
    run, _ = stream

    def fail(batch_id):
        raise OSError("after delivery")

    dead, table = BatchTable(f"{tmp_path}/dead"), BatchTable(f"{tmp_path}/results")
    run(table, on_error="continue", dead_letter=dead, after_delivery=fail)
    assert table.read(spark).count() > 0 and not (tmp_path / "dead").exists()
