"""The athlete table with its missing heights and weights filled in."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from podium.operators.measures import estimate_errors, fill_measures
from podium.session import work_folder
from podium.sources.tables import read_table

log = logging.getLogger(__name__)


def write_filled_measures(athletes: DataFrame, results: DataFrame, path: str) -> dict[str, float | None]:
    """Write the filled athlete table to ``path`` and return each measure's mean absolute error."""
    fill_measures(athletes, results).write.parquet(path)
    return estimate_errors(athletes.sparkSession.read.parquet(path)).first().asDict()


def fill_missing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heights and weights of every athlete row, estimated where missing, so that statistics can keep the row."""
    path = work_folder(spark, "filled-measures")
    errors = write_filled_measures(read_table(spark, tables_dir, "athlete_bio"), read_table(spark, tables_dir, "athlete_event_results"), path)
    log.info("mean absolute errors of the estimates: %s", errors)
    return spark.read.parquet(path)
