"""Athlete result statistics over a folder of input tables.

Every job reads ``athlete_event_results`` (facts) and ``athlete_bio``
(dimension) from the folder. The dimension keeps athlete rows whose trimmed
height and weight both read as 32-bit floats; facts are joined on
``athlete_id`` and every matching athlete row counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numeric import reads_as_number
from podium.operators import cleaning, stats
from podium.plans.sql_text import DIMENSION_CTE, duck_number
from podium.sources.tables import read_table

# Fixed report time of the whole-table statistics, so reruns are reproducible;
# pass the real run time as ``as_of`` when a job is scheduled.
REPORT_AS_OF = "2025-01-01 00:00:00"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "athlete_event_results"), read_table(spark, tables_dir, "athlete_bio")


def prepare_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete dimension with numeric measures; rows lacking either measure dropped."""
    return cleaning.prepare_dimension(read_table(spark, tables_dir, "athlete_bio"))


PREPARE_DIMENSION_SQL = f"WITH {DIMENSION_CTE} SELECT * FROM dim"


def prepare_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fact columns the statistics need, every row kept."""
    return cleaning.prepare_facts(read_table(spark, tables_dir, "athlete_event_results"))


PREPARE_FACTS_SQL = "SELECT country_noc, sport, athlete_id, medal, result_id FROM athlete_event_results"


def enrich_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact paired with every matching athlete row; the fact's country is kept."""
    facts, bio = _inputs(spark, tables_dir)
    joined = stats.enrich(cleaning.prepare_facts(facts), cleaning.prepare_dimension(bio))
    return joined.select("result_id", "athlete_id", "sport", "medal", "country_noc", "name", "sex", "height", "weight")


ENRICH_RESULTS_SQL = f"""WITH {DIMENSION_CTE}
SELECT r.result_id, r.athlete_id, r.sport, r.medal, r.country_noc, d.name, d.sex, d.height, d.weight
FROM athlete_event_results r JOIN dim d ON r.athlete_id = d.athlete_id"""


def group_stats_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean height and weight per (sport, medal, sex, country_noc)."""
    facts, bio = _inputs(spark, tables_dir)
    return stats.group_stats(facts, cleaning.prepare_dimension(bio), extended=False)


GROUP_STATS_BASIC_SQL = f"""WITH {DIMENSION_CTE}
SELECT r.sport, r.medal, d.sex, r.country_noc,
       COUNT(*) AS total_cnt_, AVG(d.height) AS height_avg_, AVG(d.weight) AS weight_avg_
FROM athlete_event_results r JOIN dim d ON r.athlete_id = d.athlete_id
GROUP BY r.sport, r.medal, d.sex, r.country_noc"""


def group_stats_extended(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Count, mean, minimum and maximum of both measures per group, stamped with ``as_of``."""
    facts, bio = _inputs(spark, tables_dir)
    return stats.group_stats(facts, cleaning.prepare_dimension(bio), extended=True, as_of=as_of)


GROUP_STATS_EXTENDED_SQL = f"""WITH {DIMENSION_CTE}
SELECT r.sport, r.medal, d.sex, r.country_noc,
       COUNT(*) AS total_athletes,
       AVG(d.height) AS avg_height, AVG(d.weight) AS avg_weight,
       MIN(d.height) AS min_height, MAX(d.height) AS max_height,
       MIN(d.weight) AS min_weight, MAX(d.weight) AS max_weight,
       TIMESTAMP '{REPORT_AS_OF}' AS timestamp
FROM athlete_event_results r JOIN dim d ON r.athlete_id = d.athlete_id
GROUP BY r.sport, r.medal, d.sex, r.country_noc"""


def group_stats_by_edition(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str | None = REPORT_AS_OF
) -> DataFrame:
    """The extended statistics with the games edition in front of the group key.

    Follows each group's measures from one games to the next; the edition is
    both the number (``edition_id``) and the name (``edition``).
    """
    facts, bio = _inputs(spark, tables_dir)
    dim = cleaning.prepare_dimension(bio)
    return stats.group_stats(facts, dim, extended=True, as_of=as_of, extra_keys=("edition_id", "edition"))


GROUP_STATS_BY_EDITION_SQL = f"""WITH {DIMENSION_CTE}
SELECT r.edition_id, r.edition, r.sport, r.medal, d.sex, r.country_noc,
       COUNT(*) AS total_athletes,
       AVG(d.height) AS avg_height, AVG(d.weight) AS avg_weight,
       MIN(d.height) AS min_height, MAX(d.height) AS max_height,
       MIN(d.weight) AS min_weight, MAX(d.weight) AS max_weight,
       TIMESTAMP '{REPORT_AS_OF}' AS timestamp
FROM athlete_event_results r JOIN dim d ON r.athlete_id = d.athlete_id
GROUP BY r.edition_id, r.edition, r.sport, r.medal, d.sex, r.country_noc"""


def distinct_athletes_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participations and exact distinct athletes per group."""
    facts, bio = _inputs(spark, tables_dir)
    return stats.distinct_athletes(facts, cleaning.prepare_dimension(bio))


DISTINCT_ATHLETES_PER_GROUP_SQL = f"""WITH {DIMENSION_CTE}
SELECT r.sport, r.medal, d.sex, r.country_noc,
       COUNT(*) AS participations, COUNT(DISTINCT r.athlete_id) AS athletes
FROM athlete_event_results r JOIN dim d ON r.athlete_id = d.athlete_id
GROUP BY r.sport, r.medal, d.sex, r.country_noc"""


def approx_distinct_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participations and a sketch estimate of distinct athletes per group."""
    facts, bio = _inputs(spark, tables_dir)
    return stats.approx_distinct_athletes(facts, cleaning.prepare_dimension(bio))


def measure_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete rows dimension preparation drops, with reason ``missing`` or ``invalid``."""
    return cleaning.measure_quarantine(read_table(spark, tables_dir, "athlete_bio"))


MEASURE_QUARANTINE_SQL = f"""SELECT athlete_id, height, weight,
       CASE WHEN height IS NULL OR weight IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM athlete_bio
WHERE ({duck_number('height')}) IS NULL OR ({duck_number('weight')}) IS NULL"""


def unmatched_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows the statistics drop, with reason ``no_id``, ``no_athlete`` or ``no_measures``.

    The athlete side is first reduced to one row per id (does any row carry
    both measures?), so the join cannot multiply facts.
    """
    facts, bio = _inputs(spark, tables_dir)
    usable = F.coalesce(reads_as_number("height") & reads_as_number("weight"), F.lit(False))
    per_id = (
        bio.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.max(usable).alias("_usable"))
        .withColumn("_known", F.lit(True))
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_athlete"))
        .when(~F.col("_usable"), F.lit("no_measures"))
    )
    # Rows without an id cannot match; left out of the join, they do not all meet in one task.
    without_id = facts.where(F.col("athlete_id").isNull()).withColumn("reason", F.lit("no_id"))
    with_id = facts.where(F.col("athlete_id").isNotNull())
    out = with_id.join(per_id, on="athlete_id", how="left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(*facts.columns, "reason").unionByName(without_id)


UNMATCHED_RESULTS_SQL = f"""WITH b AS (
    SELECT athlete_id,
           bool_or(({duck_number('height')}) IS NOT NULL AND ({duck_number('weight')}) IS NOT NULL) AS usable
    FROM athlete_bio WHERE athlete_id IS NOT NULL GROUP BY athlete_id)
SELECT r.*,
       CASE WHEN r.athlete_id IS NULL THEN 'no_id'
            WHEN b.athlete_id IS NULL THEN 'no_athlete'
            ELSE 'no_measures' END AS reason
FROM athlete_event_results r LEFT JOIN b ON r.athlete_id = b.athlete_id
WHERE r.athlete_id IS NULL OR b.athlete_id IS NULL OR NOT b.usable"""
