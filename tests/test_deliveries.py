"""Releases and incremental lake jobs on a few made-up results and athletes."""

import datetime as dt

import pytest

from podium.operators.cleaning import prepare_dimension
from podium.operators.incremental import unseen_rows
from podium.operators.stats import group_stats
from tests.conftest import rows_of

FACT = "athlete_id bigint, sport string, medal string, country_noc string, result_id bigint"
ATHLETE = "athlete_id bigint, name string, sex string, height string, weight string, country_noc string"
THEN, NOW = "2020-01-01 00:00:00", "2021-01-01 00:00:00"


def gold_of(facts, athletes):
    return rows_of(group_stats(facts.dropDuplicates(), prepare_dimension(athletes)).drop("timestamp"))


def test_unseen_rows_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, "a"), (None, None)], "x string, y string")
    first = unseen_rows(rows.limit(1), spark.createDataFrame([], "hash_a bigint, hash_b bigint"))
    assert rows_of(unseen_rows(rows, first.select("hash_a", "hash_b")).select("x", "y")) == rows_of(rows.offset(1).distinct())
