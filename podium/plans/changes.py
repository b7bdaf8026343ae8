"""Applying the athlete change feed: merge into the table, or rebuild it as of a time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from podium.operators.asof import version_history
from podium.operators.changes import apply_changes, table_as_of
from podium.session import work_folder
from podium.sources.tables import read_table

# Example point in time for rebuilding the athlete table.
AS_OF_EXAMPLE = _dt.datetime(2026, 8, 9, tzinfo=_dt.timezone.utc)


def merge_bio_changes_into(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Upsert the change feed into the athlete table and replace ``output_path`` with the result."""
    bio = read_table(spark, tables_dir, "athlete_bio")
    feed = read_table(spark, tables_dir, "bio_changes")
    apply_changes(bio, feed).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def merge_bio_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged athlete table, written to a new folder under the shared work folder."""
    return merge_bio_changes_into(spark, tables_dir, work_folder(spark, "athlete_bio_merged"))


_LATEST = """latest AS (SELECT athlete_id, MAX(changed_at) AS m FROM feed GROUP BY athlete_id),
winners AS (SELECT DISTINCT f.* FROM feed f JOIN latest l ON f.athlete_id = l.athlete_id AND f.changed_at = l.m)"""

_MERGED = """SELECT b.athlete_id, b.name, b.sex, b.born, b.height, b.weight, b.country_noc, b.description,
       CAST(NULL AS TIMESTAMP) AS changed_at
FROM athlete_bio b
WHERE b.athlete_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest l WHERE l.athlete_id = b.athlete_id)
UNION ALL
SELECT athlete_id, name, sex, born, height, weight, country_noc, description, timezone('UTC', changed_at)
FROM winners"""

MERGE_BIO_CHANGES_SQL = f"WITH feed AS (SELECT * FROM bio_changes), {_LATEST} {_MERGED}"


def bio_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | str = AS_OF_EXAMPLE) -> DataFrame:
    """The athlete table as it stood at ``as_of``."""
    return table_as_of(read_table(spark, tables_dir, "athlete_bio"), read_table(spark, tables_dir, "bio_changes"), as_of)


BIO_AS_OF_SQL = (
    "WITH feed AS (SELECT * FROM bio_changes WHERE changed_at <= TIMESTAMPTZ '2026-08-09 00:00:00+00'), "
    f"{_LATEST} {_MERGED}"
)


def bio_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every athlete row with the interval in which it was current.

    Point-in-time questions become range lookups on this table
    (``valid_from <= t < valid_to``) instead of rebuilding the table for each time.
    """
    return version_history(read_table(spark, tables_dir, "athlete_bio"), read_table(spark, tables_dir, "bio_changes"))


BIO_VERSION_HISTORY_SQL = """WITH feed AS (
  SELECT DISTINCT * FROM bio_changes WHERE athlete_id IS NOT NULL AND changed_at IS NOT NULL),
times AS (
  SELECT athlete_id, changed_at,
         ROW_NUMBER() OVER (PARTITION BY athlete_id ORDER BY changed_at) AS version,
         LEAD(changed_at) OVER (PARTITION BY athlete_id ORDER BY changed_at) AS valid_to
  FROM (SELECT DISTINCT athlete_id, changed_at FROM feed)),
firsts AS (SELECT athlete_id, MIN(changed_at) AS first_change FROM feed GROUP BY athlete_id)
SELECT b.athlete_id, b.name, b.sex, b.born, b.height, b.weight, b.country_noc, b.description,
       CAST(0 AS BIGINT) AS version, CAST(NULL AS TIMESTAMP) AS valid_from,
       timezone('UTC', f.first_change) AS valid_to
FROM athlete_bio b LEFT JOIN firsts f ON b.athlete_id = f.athlete_id
WHERE b.athlete_id IS NOT NULL
UNION ALL
SELECT c.athlete_id, c.name, c.sex, c.born, c.height, c.weight, c.country_noc, c.description,
       t.version, timezone('UTC', c.changed_at), timezone('UTC', t.valid_to)
FROM feed c JOIN times t ON c.athlete_id = t.athlete_id AND c.changed_at = t.changed_at"""
