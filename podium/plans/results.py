"""Jobs over the result table itself: medal standings, and results whose athlete number is lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.numeric import trimmed
from podium.session import work_folder
from podium.sources.tables import read_table, written
from podium.streaming.dimension import BROADCAST_MAX_BYTES, measured_bytes

MEDALS = ("gold", "silver", "bronze")
GAMES = ("edition_id", "edition")


def medal_standings(results: DataFrame) -> DataFrame:
    """Medals and place of every country with a medal, per games.

    A medal is one (result, country, kind), so team members and repeated rows add nothing.
    Countries with the same medals share a place.
    """
    country = (*GAMES, "country_noc")
    won = results.where(F.col("country_noc").isNotNull()).select(*country, "result_id", F.lower(trimmed("medal")).alias("medal"))
    medals = won.where(F.col("medal").isin(*MEDALS)).distinct()
    counts = medals.groupBy(*country).agg(
        *[F.count_if(F.col("medal") == m).alias(m) for m in MEDALS], F.count(F.lit(1)).alias("total")
    )
    # One row per country is left, so a window per games stays small.
    best_first = Window.partitionBy(*GAMES).orderBy(*[F.desc(m) for m in MEDALS])
    return counts.withColumn("place", F.rank().over(best_first))


def medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal standings of every games in the result table."""
    return medal_standings(read_table(spark, tables_dir, "athlete_event_results"))


MEDAL_TABLE_SQL = r"""WITH m AS (
    SELECT DISTINCT edition_id, edition, country_noc, result_id,
           lower(regexp_replace(medal, '^\s+|\s+$', '', 'g')) AS medal
    FROM athlete_event_results WHERE country_noc IS NOT NULL),
c AS (
    SELECT edition_id, edition, country_noc,
           COUNT(*) FILTER (WHERE medal = 'gold') AS gold, COUNT(*) FILTER (WHERE medal = 'silver') AS silver,
           COUNT(*) FILTER (WHERE medal = 'bronze') AS bronze, COUNT(*) AS total
    FROM m WHERE medal IN ('gold', 'silver', 'bronze') GROUP BY edition_id, edition, country_noc)
SELECT *, rank() OVER (PARTITION BY edition_id, edition ORDER BY gold DESC, silver DESC, bronze DESC) AS place FROM c"""


def comparable_name(col: str) -> Column:
    """Text in lower case with single spaces, for comparing names."""
    return F.lower(F.regexp_replace(trimmed(col), r"\s+", " "))


def split_by_known_athlete(results: DataFrame, athletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results of athletes in ``athletes``, results without a number or with an unknown one)."""
    known = athletes.select("athlete_id").where(F.col("athlete_id").isNotNull()).distinct()
    numbered = results.where(F.col("athlete_id").isNotNull())
    # Only numbers are matched with the athletes. Unknown ones are few as a rule, so whole results need not be shuffled.
    unknown = written(numbered.select("athlete_id").distinct().join(known, "athlete_id", "left_anti"), "unknown-athletes")
    if measured_bytes(unknown)[1] <= BROADCAST_MAX_BYTES:
        unknown = F.broadcast(unknown)
    # Rows without a number stay out of the join, where they would all meet in one task.
    lost = results.where(F.col("athlete_id").isNull()).unionByName(numbered.join(unknown, "athlete_id", "left_semi").select(*results.columns))
    return numbered.join(unknown, "athlete_id", "left_anti").select(*results.columns), lost


def find_athletes(lost: DataFrame, athletes: DataFrame) -> DataFrame:
    """Add ``found_id`` and ``outcome`` to results by looking their athlete up by name.

    A name that several athletes share is settled by the result's country, if only one of them has
    a row with it. ``outcome`` is 'found', 'ambiguous' or 'unknown'.
    """
    people = athletes.where(F.col("athlete_id").isNotNull()).select(
        comparable_name("name").alias("_name"), comparable_name("country_noc").alias("_country"), F.col("athlete_id").alias("_id")
    )
    # The smallest and the largest candidate are the same where there is only one.
    first, last = F.min("_id"), F.max("_id")
    by_name = people.where("_name IS NOT NULL").groupBy("_name").agg(first.alias("_first"), last.alias("_last"))
    by_country = (
        people.where("_name IS NOT NULL AND _country IS NOT NULL")
        .groupBy("_name", "_country")
        .agg(first.alias("_local_first"), last.alias("_local_last"))
    )
    keyed = lost.withColumns({"_name": comparable_name("athlete"), "_country": comparable_name("country_noc")})
    found = F.when(F.col("_first") == F.col("_last"), F.col("_first")).when(
        F.col("_local_first") == F.col("_local_last"), F.col("_local_first")
    )
    outcome = F.when(F.col("_first").isNull(), "unknown").when(F.col("found_id").isNotNull(), "found").otherwise("ambiguous")
    looked_up = keyed.join(by_name, "_name", "left").join(by_country, ["_name", "_country"], "left")
    return looked_up.withColumn("found_id", found).withColumn("outcome", outcome).select(*lost.columns, "found_id", "outcome")


def recover_athlete_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results with a missing or unknown athlete number, and the number found by name.

    The whole result table, with the found numbers filled in, is written to the shared folder.
    """
    results = read_table(spark, tables_dir, "athlete_event_results")
    athletes = read_table(spark, tables_dir, "athlete_bio")
    root = work_folder(spark, "recovered-results")
    known, lost = split_by_known_athlete(results, athletes)
    find_athletes(lost, athletes).write.parquet(f"{root}/looked_up")
    looked_up = spark.read.parquet(f"{root}/looked_up")
    filled = looked_up.withColumn("athlete_id", F.coalesce("found_id", "athlete_id")).select(*results.columns)
    known.unionByName(filled).write.parquet(f"{root}/athlete_event_results")
    return looked_up.select("result_id", "athlete", "country_noc", "athlete_id", "found_id", "outcome")


def _duck_name(col: str) -> str:
    return rf"lower(regexp_replace(regexp_replace({col}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"


RECOVER_ATHLETE_IDS_SQL = f"""WITH p AS (
    SELECT DISTINCT athlete_id AS id, {_duck_name('name')} AS name, {_duck_name('country_noc')} AS country
    FROM athlete_bio WHERE athlete_id IS NOT NULL),
n AS (SELECT name, COUNT(DISTINCT id) AS ids, MIN(id) AS id FROM p GROUP BY name),
c AS (SELECT name, country, COUNT(DISTINCT id) AS ids, MIN(id) AS id FROM p GROUP BY name, country),
f AS (
    SELECT r.result_id, r.athlete, r.country_noc, r.athlete_id, n.ids,
           CASE WHEN n.ids = 1 THEN n.id WHEN c.ids = 1 THEN c.id END AS found_id
    FROM athlete_event_results r
    LEFT JOIN n ON n.name = {_duck_name('r.athlete')}
    LEFT JOIN c ON c.name = n.name AND c.country = {_duck_name('r.country_noc')}
    WHERE r.athlete_id IS NULL OR r.athlete_id NOT IN (SELECT id FROM p))
SELECT result_id, athlete, country_noc, athlete_id, found_id,
       CASE WHEN ids IS NULL THEN 'unknown' WHEN found_id IS NOT NULL THEN 'found' ELSE 'ambiguous' END AS outcome
FROM f"""
