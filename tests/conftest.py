"""Shared fixtures: one local session, the table folders, and row comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("athlete_bio", "athlete_event_results", "result_messages", "bio_changes")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("podium-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """Tables with NULLs, repeated rows and repeated keys, beside the sized folders."""
    path = f"{os.path.dirname(data_root)}/odd" if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder next to the test data")
    return path


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _order(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_order)


def same_rows(actual: list, expected: list) -> None:
    """Multiset equality of row tuples, floats compared to six places."""
    a = sorted((tuple(norm(v) for v in r) for r in actual), key=_order)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=_order)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only actual: {list(sa - sb)[:3]}; only expected: {list(sb - sa)[:3]}"
        )
