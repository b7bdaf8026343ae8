"""Streams that take a capped number of records from a topic log at a fixed interval."""

import datetime as dt

import pytest
from podium.schema import TOPIC_SCHEMA
from podium.sources.topic import Topic, stream_topic

START = dt.datetime(2026, 8, 1)


def _records(spark, offsets):
    """Made-up records, most of them in partition 0."""
    rows = [(None, str(o).encode(), "t", int(o % 7 == 0), o, START + dt.timedelta(seconds=o), 0) for o in offsets]
    return spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(5)


def test_a_log_of_larger_files_is_refused(spark, tmp_path):
    for per_file in (None, 50):
        with pytest.raises(ValueError):
            stream_topic(spark, Topic("t", path=f"{tmp_path}/log", records_per_file=per_file), max_records_per_trigger=20)
