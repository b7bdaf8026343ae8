"""Repair of unusable topic records from the result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import key_as_id
from podium.operators.matching import match_known_fields
from podium.operators.messages import facts_to_messages, invalid_reason
from podium.plans.topics import DECODED_CTE, INPUT_TOPIC
from podium.schema import FACT_COLUMNS
from podium.session import work_folder
from podium.sources.tables import read_table, written
from podium.sources.topic import Topic, publish

RECORD = ("topic", "partition", "offset")
_OTHERS = [c for c in FACT_COLUMNS if c != "result_id"]


def held_fields(records: DataFrame) -> DataFrame:
    """``records`` with the result fields that their payload holds.

    An unreadable payload holds none. A quoted athlete id counts as its number, and a missing result id is
    read from the key. A record that holds a value of another type, which no result can agree with, gets no result id.
    """
    parsed = records.withColumn("_p", F.try_parse_json(F.try_validate_utf8(F.col("value").cast("string"))))

    def kind(name: str) -> Column:
        field = F.schema_of_variant(F.try_variant_get("_p", f"$.{name}", "variant"))
        return F.when(F.schema_of_variant("_p").startswith("OBJECT"), field)

    fields, possible = {}, F.lit(True)
    for name in FACT_COLUMNS:
        is_id = name.endswith("_id")
        value = F.when(kind(name).isin("BIGINT", "STRING"), F.try_variant_get("_p", f"$.{name}", "string"))
        if is_id:
            value = F.when(value.rlike("^-?[0-9]+$"), value.try_cast("bigint"))
        else:
            value = F.when(kind(name) == "STRING", value)
        fields[name] = value
        possible = possible & (F.coalesce(kind(name), F.lit("VOID")).isin("VOID") | value.isNotNull())
    known = parsed.select(*records.columns, *[c.alias(n) for n, c in fields.items()], possible.alias("_possible"))
    number = F.when(F.col("_possible"), F.coalesce("result_id", key_as_id(F.col("key").cast("string"))))
    return known.withColumn("result_id", number).drop("_possible")


def repair_records(records: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per unusable record: its place in the topic, ``repaired``, and the result it stands for.

    A record is repaired if exactly one different result has its number, agrees with every field it
    holds, and has an athlete and a sport. The result's fields are NULL otherwise.
    """
    bad = held_fields(records.where(invalid_reason().isNotNull()))
    found = match_known_fields(bad, facts, "result_id", _OTHERS)
    sure = (F.col("matches") == 1) & F.col("match.athlete_id").isNotNull() & F.col("match.sport").isNotNull()
    fields = [F.when(sure, F.col(f"match.{c}")).alias(c) for c in FACT_COLUMNS[:-1]]
    return found.select(*RECORD, "key", "value", F.coalesce(sure, F.lit(False)).alias("repaired"), *fields, F.when(sure, F.col("match.result_id")).alias("result_id"))


def republish_repaired(records: DataFrame, facts: DataFrame, topic: Topic, dead_letter_path: str) -> DataFrame:
    """Publish the repaired records to ``topic``, append the others unchanged to the dead-letter table, and return all of them."""
    found = written(repair_records(records, facts), "repaired-records")
    publish(facts_to_messages(found.where("repaired"), binary=True), topic)
    found.where("NOT repaired").select(*RECORD, "key", "value").write.mode("append").parquet(dead_letter_path)
    return found.drop("key", "value")


def repair_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every unusable record of the input topic."""
    root = work_folder(spark, "repair_dead_letters")
    records, facts = read_table(spark, tables_dir, "result_messages"), read_table(spark, tables_dir, "athlete_event_results")
    return republish_repaired(records, facts, Topic(INPUT_TOPIC, path=f"{root}/topic"), f"{root}/dead_letters")


def _held(name: str) -> str:
    return f"CASE WHEN json_type(js, '$.{name}') <> 'NULL' THEN json_extract_string(js, '$.{name}') END"


REPAIR_DEAD_LETTERS_SQL = f"""WITH {DECODED_CTE},
u AS (SELECT "partition", "offset", {', '.join(f'{_held(c)} AS {c}' for c in _OTHERS)},
             COALESCE(TRY_CAST({_held('result_id')} AS BIGINT), CASE WHEN regexp_full_match(decode(key), '[0-9]+') THEN TRY_CAST(decode(key) AS BIGINT) END) AS result_id
      FROM d WHERE js IS NULL OR athlete_id IS NULL OR sport IS NULL),
f AS (SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM athlete_event_results),
c AS (SELECT u."partition", u."offset", COUNT(f.result_id) AS n, {', '.join(f'ANY_VALUE(f.{c}) AS {c}' for c in FACT_COLUMNS)}
      FROM u LEFT JOIN f ON u.result_id = f.result_id
           AND {' AND '.join(f'(u.{c} IS NULL OR u.{c} = CAST(f.{c} AS VARCHAR))' for c in _OTHERS)}
      GROUP BY ALL),
s AS (SELECT *, n = 1 AND athlete_id IS NOT NULL AND sport IS NOT NULL AS repaired FROM c)
SELECT '{INPUT_TOPIC}' AS topic, "partition", "offset", repaired, {', '.join(f'CASE WHEN repaired THEN {c} END AS {c}' for c in FACT_COLUMNS)}
FROM s"""
