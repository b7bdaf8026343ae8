"""Names and types shared by the athlete results jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The four columns every statistic is grouped by.
GROUP_KEYS = ("sport", "medal", "sex", "country_noc")

# The two body measures summarised per group.
MEASURES = ("height", "weight")

# Join key between the result facts and the athlete dimension.
ATHLETE_KEY = "athlete_id"

# Columns of the athlete dimension kept for enrichment.
DIMENSION_COLUMNS = ("athlete_id", "name", "sex", "height", "weight", "country_noc")

# Columns of the result facts the statistics need, in message order.
FACT_COLUMNS = ("country_noc", "sport", "athlete_id", "medal", "result_id")

# JSON payload of an input-topic record: ids are 32-bit JSON integers.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.IntegerType()),
        T.StructField("sport", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("result_id", T.IntegerType()),
    ]
)

# Record layout of a topic as a Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Field order of the basic statistics message value.
BASIC_STATS_FIELDS = ("sport", "medal", "sex", "country_noc", "total_cnt_", "height_avg_", "weight_avg_")

# Field order of the extended statistics message value.
EXTENDED_STATS_FIELDS = (
    "sport",
    "medal",
    "sex",
    "country_noc",
    "total_athletes",
    "avg_height",
    "avg_weight",
    "min_height",
    "max_height",
    "min_weight",
    "max_weight",
    "timestamp",
)
