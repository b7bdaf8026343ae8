"""Text cleaning and deduplication jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.text import clean_text as clean_text_expr
from podium.operators import changes, cleaning, dedup
from podium.plans.sql_text import duck_clean
from podium.sources.tables import read_table, read_tables

FACT_STRING_COLUMNS = ("edition", "country_noc", "sport", "event", "athlete", "pos", "medal")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete names cleaned to the allowed character set; NULL stays NULL."""
    bio = read_table(spark, tables_dir, "athlete_bio")
    return bio.select("athlete_id", "name", clean_text_expr("name").alias("name_clean"))


CLEAN_TEXT_SQL = f"SELECT athlete_id, name, {duck_clean('name')} AS name_clean FROM athlete_bio"


def clean_text_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions cleaned with NULL turned into the text 'None'."""
    bio = read_table(spark, tables_dir, "athlete_bio")
    return bio.select("athlete_id", "description", clean_text_expr("description", null_token="None").alias("description_clean"))


CLEAN_TEXT_COMPAT_SQL = (
    f"SELECT athlete_id, description, COALESCE({duck_clean('description')}, 'None') AS description_clean FROM athlete_bio"
)


def clean_string_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string column of the results cleaned in place; schema unchanged."""
    return cleaning.clean_string_columns(read_table(spark, tables_dir, "athlete_event_results"))


CLEAN_STRING_COLUMNS_SQL = (
    "SELECT "
    + ", ".join(
        f"{duck_clean(c)} AS {c}" if c in FACT_STRING_COLUMNS else c
        for c in (
            "edition", "edition_id", "country_noc", "sport", "event", "result_id",
            "athlete", "athlete_id", "pos", "medal", "is_team_sport",
        )
    )
    + " FROM athlete_event_results"
)


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct result rows, NULLs equal."""
    return dedup.dedup_rows(read_table(spark, tables_dir, "athlete_event_results"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM athlete_event_results"


def dedup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole result row per (result_id, athlete_id)."""
    return dedup.dedup_keys(read_table(spark, tables_dir, "athlete_event_results"), ["result_id", "athlete_id"])


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's earliest change."""
    return dedup.dedup_keep(read_table(spark, tables_dir, "bio_changes"), ["athlete_id"], ["changed_at"], "first")


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's latest change."""
    return dedup.dedup_keep(read_table(spark, tables_dir, "bio_changes"), ["athlete_id"], ["changed_at"], "last")


DEDUP_TABLES = ("athlete_bio", "athlete_event_results", "bio_changes")


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after whole-row deduplication, and rows removed, per table."""
    return dedup.dedup_counts(read_tables(spark, tables_dir, DEDUP_TABLES))


DEDUP_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_removed
FROM (SELECT COUNT(*) AS n FROM {t}) b, (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM {t})) a"""
    for t in DEDUP_TABLES
)


def bio_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete ids with two or more distinct rows."""
    return changes.key_conflicts(read_table(spark, tables_dir, "athlete_bio"))


BIO_KEY_CONFLICTS_SQL = """WITH d AS (
    SELECT athlete_id, name, sex, born, height, weight, country_noc, description, COUNT(*) AS n
    FROM athlete_bio WHERE athlete_id IS NOT NULL
    GROUP BY athlete_id, name, sex, born, height, weight, country_noc, description)
SELECT athlete_id, COUNT(*) AS versions, CAST(SUM(n) AS BIGINT) AS row_count
FROM d GROUP BY athlete_id HAVING COUNT(*) >= 2"""
