"""Jobs over topics: publishing facts, reading back, decoding, dead-lettering and auditing.

``result_messages`` in the input folder holds the input topic's records in
the Kafka record layout.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from podium.operators import audit, cleaning, messages, stats
from podium.plans.sql_text import DIMENSION_CTE
from podium.plans.statistics import REPORT_AS_OF
from podium.session import work_folder
from podium.sources.tables import read_table
from podium.sources.topic import Topic, publish, read_topic

log = logging.getLogger(__name__)

INPUT_TOPIC = "results_in"


def publish_facts(facts: DataFrame, topic: Topic) -> int:
    """Publish every fact row as one keyed JSON message; returns the number published.

    The count is observed on the write itself, so the table is read once.
    """
    sent = Observation("published")
    msgs = messages.facts_to_messages(facts, binary=True).observe(sent, F.count(F.lit(1)).alias("rows"))
    publish(msgs, topic)
    n = int(sent.get["rows"])
    log.info("published %d messages to topic %s", n, topic.name)
    return n


def table_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all result rows to a topic log in the shared work folder and read the messages back."""
    topic = Topic(INPUT_TOPIC, path=work_folder(spark, "topic-results_in"))
    publish_facts(read_table(spark, tables_dir, "athlete_event_results"), topic)
    return read_topic(spark, topic).select("key", "value")


def read_result_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's partition, offset, and key and value decoded from UTF-8."""
    recs = read_table(spark, tables_dir, "result_messages")
    return recs.select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


READ_RESULT_TOPIC_SQL = 'SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM result_messages'


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded result fields per record, with the key as fallback id and a validity flag."""
    recs = read_table(spark, tables_dir, "result_messages")
    return messages.decode_records(recs, keep=("partition", "offset"))


def _duck_int(path: str, out_type: str) -> str:
    return (
        f"CASE WHEN json_type(js, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(js, '{path}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string(js, '{path}') AS {out_type}) END"
    )


def _duck_text(path: str) -> str:
    return f"CASE WHEN json_type(js, '{path}') <> 'NULL' THEN json_extract_string(js, '{path}') END"


# Records with the value parsed only when it is one valid JSON object.
DECODED_CTE = f"""r AS (
    SELECT "partition", "offset", "timestamp", key, value, decode(key) AS k, decode(value) AS v FROM result_messages),
j AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS js FROM r),
d AS (
    SELECT "partition", "offset", "timestamp", key, value, js,
           COALESCE({_duck_int('$.result_id', 'BIGINT')},
                    CASE WHEN regexp_full_match(k, '[0-9]+') THEN TRY_CAST(k AS BIGINT) END) AS result_id,
           {_duck_int('$.athlete_id', 'INTEGER')} AS athlete_id,
           {_duck_text('$.sport')} AS sport,
           {_duck_text('$.medal')} AS medal,
           {_duck_text('$.country_noc')} AS country_noc
    FROM j)"""

DECODE_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT "partition", "offset", result_id, athlete_id, sport, medal, country_noc,
       athlete_id IS NOT NULL AND sport IS NOT NULL AS valid
FROM d"""


def quarantine_records(records: DataFrame, dead_letter_path: str) -> DataFrame:
    """Append unusable records with their reason to the dead-letter table; return the usable ones unchanged."""
    good, bad = messages.split_bad_records(records)
    bad.select("partition", "offset", "key", "value", "reason").write.mode("append").parquet(dead_letter_path)
    return good


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table after diverting the input topic's unusable records."""
    path = work_folder(spark, "dead-letter")
    quarantine_records(read_table(spark, tables_dir, "result_messages"), path)
    return spark.read.parquet(path)


QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT "partition", "offset", key, value,
       CASE WHEN js IS NULL THEN 'unreadable'
            WHEN athlete_id IS NULL THEN 'no_athlete_id'
            ELSE 'no_sport' END AS reason
FROM d WHERE js IS NULL OR athlete_id IS NULL OR sport IS NULL"""


def encode_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows as messages: result id key, five-field JSON value (text)."""
    return messages.facts_to_messages(read_table(spark, tables_dir, "athlete_event_results"))


def _duck_field(name: str, expr: str, numeric: bool = False) -> str:
    # Spark writes NaN as the JSON string "NaN".
    value = f"CASE WHEN isnan({expr}) THEN '\"NaN\"' ELSE to_json({expr}) END" if numeric else f"to_json({expr})"
    return f"CASE WHEN {expr} IS NOT NULL THEN '\"{name}\":' || {value} END"


ENCODE_FACTS_SQL = (
    "SELECT CAST(result_id AS VARCHAR) AS key, '{' || concat_ws(',', "
    + ", ".join(_duck_field(c, c) for c in ("country_noc", "sport", "athlete_id", "medal", "result_id"))
    + ") || '}' AS value FROM athlete_event_results"
)


def publish_missing(facts: DataFrame, records: DataFrame, topic: Topic) -> None:
    """Publish each different result of ``facts`` that none of ``records`` states yet, once."""
    stated = messages.held_results(records).distinct().withColumn("value", F.col("value").cast("binary"))
    unique = cleaning.prepare_facts(facts).distinct()
    publish(messages.facts_to_messages(unique, binary=True).join(stated, "value", "left_anti").select("key", "value"), topic)


def publish_new_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages for results that the input topic does not hold yet, after publishing them."""
    topic = Topic(INPUT_TOPIC, path=work_folder(spark, "topic-results_in"))
    facts = read_table(spark, tables_dir, "athlete_event_results")
    publish_missing(facts, read_table(spark, tables_dir, "result_messages"), topic)
    return read_topic(spark, topic).select("key", "value")


def _duck_exact(name: str) -> str:
    types = "'UBIGINT', 'BIGINT'" if name.endswith("_id") else "'VARCHAR'"
    return f"COALESCE(json_type(js, '$.{name}'), 'NULL') IN ('NULL', {types})"


PUBLISH_NEW_RESULTS_SQL = f"""WITH {DECODED_CTE},
stated AS (
    SELECT {_duck_text('$.country_noc')} AS country_noc, {_duck_text('$.sport')} AS sport,
           CAST({_duck_text('$.athlete_id')} AS BIGINT) AS athlete_id, {_duck_text('$.medal')} AS medal,
           COALESCE(CAST({_duck_text('$.result_id')} AS BIGINT), result_id) AS result_id
    FROM d WHERE js IS NOT NULL
      AND {' AND '.join(_duck_exact(c) for c in ('country_noc', 'sport', 'athlete_id', 'medal', 'result_id'))}),
fresh AS (
    SELECT country_noc, sport, athlete_id, medal, result_id FROM athlete_event_results
    EXCEPT SELECT * FROM stated)
SELECT encode(key) AS key, encode(value) AS value FROM ({ENCODE_FACTS_SQL.replace('FROM athlete_event_results', 'FROM fresh')})"""


def _basic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_table(spark, tables_dir, "athlete_event_results")
    dim = cleaning.prepare_dimension(read_table(spark, tables_dir, "athlete_bio"))
    return stats.group_stats(facts, dim, extended=False)


def encode_stats_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic group statistics as messages keyed by the group values joined with '_'."""
    return messages.basic_stats_messages(_basic_stats(spark, tables_dir))


def encode_stats_extended(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Extended group statistics as messages keyed by the group values joined with '|'."""
    facts = read_table(spark, tables_dir, "athlete_event_results")
    dim = cleaning.prepare_dimension(read_table(spark, tables_dir, "athlete_bio"))
    return messages.extended_stats_messages(stats.group_stats(facts, dim, extended=True, as_of=as_of))


def encode_unkeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic group statistics as value-only messages."""
    return messages.unkeyed_stats_messages(_basic_stats(spark, tables_dir))


def encode_random_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete rows as messages with random UUID keys and all columns as JSON."""
    return messages.rows_to_random_key_messages(read_table(spark, tables_dir, "athlete_bio"))


_STATS_CTE = f"""{DIMENSION_CTE},
s AS (SELECT r.sport, r.medal, d.sex, r.country_noc,
             COUNT(*) AS total_cnt_, AVG(d.height) AS height_avg_, AVG(d.weight) AS weight_avg_
      FROM athlete_event_results r JOIN dim d ON r.athlete_id = d.athlete_id
      GROUP BY r.sport, r.medal, d.sex, r.country_noc)"""

_BASIC_VALUE = (
    "'{' || concat_ws(',', "
    + ", ".join(
        _duck_field(c, c, c.endswith("avg_")) for c in ("sport", "medal", "sex", "country_noc", "total_cnt_", "height_avg_", "weight_avg_")
    )
    + ") || '}'"
)

ENCODE_STATS_BASIC_SQL = f"""WITH {_STATS_CTE}
SELECT sport || '_' || medal || '_' || sex || '_' || country_noc AS key, {_BASIC_VALUE} AS value FROM s"""

ENCODE_UNKEYED_SQL = f"WITH {_STATS_CTE} SELECT {_BASIC_VALUE} AS value FROM s"


def topic_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offsets and gaps, times, late stamps and repeated payloads."""
    return audit.topic_offset_report(read_table(spark, tables_dir, "result_messages"))


TOPIC_OFFSET_REPORT_SQL = """WITH m AS (
    SELECT topic, "partition", "offset" AS o, "timestamp" AS ts, key, value FROM result_messages),
w AS (
    SELECT *, MAX(ts) OVER (PARTITION BY topic, "partition" ORDER BY o
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM m),
rep AS (
    SELECT topic, "partition", CAST(SUM(n - 1) AS BIGINT) AS repeated_payloads
    FROM (SELECT topic, "partition", key, value, COUNT(*) AS n FROM m GROUP BY topic, "partition", key, value)
    GROUP BY topic, "partition"),
base AS (
    SELECT topic, "partition", COUNT(*) AS records, MIN(o) AS min_offset, MAX(o) AS max_offset,
           MIN(ts) AS min_ts, MAX(ts) AS max_ts,
           COUNT(*) FILTER (WHERE ts < prior_max) AS late_records
    FROM w GROUP BY topic, "partition")
SELECT b.topic, b."partition", b.records, b.min_offset, b.max_offset,
       b.max_offset - b.min_offset + 1 - b.records AS gaps,
       timezone('UTC', b.min_ts) AS min_ts, timezone('UTC', b.max_ts) AS max_ts,
       b.late_records, rep.repeated_payloads
FROM base b JOIN rep ON b.topic = rep.topic AND b."partition" = rep."partition\""""


PROFILE_TABLES = ("athlete_bio", "athlete_event_results", "result_messages", "bio_changes")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and emptiness of each input table; schema and preview printed."""
    return audit.table_profile({t: read_table(spark, tables_dir, t) for t in PROFILE_TABLES})
