"""Operators without reference SQL, checked against brute force, round trips or error bounds.

Rows are built here and include odd ones: NULL keys, ties, repeated rows and
repeated keys. Names, ids and measures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from podium.operators import audit, dedup, messages, stats
from podium.operators.asof import version_history, versions_at
from podium.operators.cleaning import prepare_dimension
from podium.plans import statistics
from podium.schema import GROUP_KEYS
from podium.streaming.sinks import RetryPolicy, Sink, deliver_in_order, write_with_retry
from tests.conftest import same_rows

T0 = dt.datetime(2026, 8, 1)


def _changes(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(200):
        aid = rnd.choice([1, 2, 3, 4, 5, None])
        rows.append((aid, f"v{i}", T0 + dt.timedelta(hours=i)))
    rows += [rows[0], rows[5]]
    return spark.createDataFrame(rows, "athlete_id int, name string, changed_at timestamp")


@pytest.mark.parametrize("keep", ["first", "last"])
def test_keep_first_and_last_match_brute_force(spark, keep):
    df = _changes(spark)
    got = dedup.dedup_keep(df, ["athlete_id"], ["changed_at"], keep)
    best = {}
    for aid, name, ts in df.collect():
        cur = best.get(aid)
        if cur is None or (ts < cur[2] if keep == "first" else ts > cur[2]):
            best[aid] = (aid, name, ts)
    assert got.columns == df.columns
    same_rows(got.collect(), list(best.values()))


def test_dedup_counts_name_rows_shortly_and_tell_them_apart(spark):
    rows = [("a", None, [1, None]), (None, "a", [1, None]), ("a", None, [None, 1]), ("a", None, [1, None]), ("ab", "", None), ("a", "b", None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z array<int>")
    assert {t for _, t in df.drop("z").select(*dedup.row_names(df.drop("z"))).dtypes} == {"bigint"}
    got = {tuple(r) for r in dedup.dedup_counts({"all": df, "text": df.drop("z"), "none": df.limit(0)}).collect()}
    assert got == {("all", 8, 6, 2), ("text", 8, 5, 3), ("none", 0, 0, 0)}


def test_dedup_keys_keeps_one_existing_row_per_key(spark):
    rows = [(1, 10, "a"), (1, 10, "b"), (1, 11, "c"), (None, 10, "d"), (None, 10, "e"), (2, None, None)]
    df = spark.createDataFrame(rows, "result_id int, athlete_id int, x string")
    got = dedup.dedup_keys(df, ["result_id", "athlete_id"]).collect()
    assert len(got) == 4
    assert {(r[0], r[1]) for r in got} == {(1, 10), (1, 11), (None, 10), (2, None)}
    assert all(tuple(r) in rows for r in got)


def test_approx_distinct_athletes_is_within_error_of_exact(spark, small_tables):
    exact = statistics.distinct_athletes_per_group(spark, small_tables)
    est = statistics.approx_distinct_athletes(spark, small_tables)
    j = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in GROUP_KEYS])
    assert j.count() == exact.count() == est.count()
    worst = j.select(F.max(F.abs(F.col("athletes_est") - F.col("athletes")) / F.col("athletes"))).first()[0]
    assert worst <= 0.05
    assert j.where(exact["participations"] != est["participations"]).count() == 0


def test_random_key_messages_round_trip(spark):
    rows = [(1, "Ann O'Neil", None), (2, 'say "hi"', 1.5), (2, "dup", 1.5), (None, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, h double")
    msgs = messages.rows_to_random_key_messages(df).collect()
    assert len({m["key"] for m in msgs}) == len(rows)
    back = [json.loads(m["value"]) for m in msgs]
    same_rows([(b.get("id"), b.get("name"), b.get("h")) for b in back], rows)


def test_fact_messages_decode_back_to_the_facts(spark):
    rows = [("USA", "Rowing", 7, "Gold", 100), ("FRA", None, 8, None, 101), (None, "Judo", None, "Bronze", 102)]
    facts = spark.createDataFrame(rows, "country_noc string, sport string, athlete_id int, medal string, result_id bigint")
    decoded = messages.decode_records(messages.facts_to_messages(facts, binary=True))
    got = decoded.select("country_noc", "sport", "athlete_id", "medal", "result_id").collect()
    same_rows(got, rows)
    assert [r["valid"] for r in decoded.orderBy("result_id").collect()] == [True, False, False]


def test_merged_partials_equal_one_shot_statistics(spark, odd_tables):
    facts = statistics.prepare_facts(spark, odd_tables)
    dim = statistics.prepare_dimension(spark, odd_tables)
    whole = stats.group_stats(facts, dim, extended=True, as_of=T0)
    parts = facts.withColumn("_part", F.abs(F.xxhash64("result_id")) % 3)
    per_part = [
        stats.group_stats(parts.where(F.col("_part") == i).drop("_part"), dim, extended=True, as_of=T0) for i in range(3)
    ]
    merged = stats.merge_partials(per_part[0].unionByName(per_part[1]).unionByName(per_part[2]), extended=True, as_of=T0)
    assert merged.columns == whole.columns
    same_rows(merged.collect(), whole.collect())


def test_pre_aggregated_and_row_joined_statistics_agree(spark, odd_tables):
    facts = statistics.prepare_facts(spark, odd_tables)
    dim = statistics.prepare_dimension(spark, odd_tables)
    a = stats.group_stats(facts, dim, extended=True, as_of=T0)
    b = stats.group_stats(facts, dim, extended=True, as_of=T0, pre_aggregate=False)
    same_rows(a.collect(), b.select(*a.columns).collect())


def _timeline(spark, seed=11):
    """A hot key with many changes and records spread over days, plus cold, unknown and NULL keys."""
    rnd = random.Random(seed)
    base_rows = [(1, "b1"), (1, "b1"), (2, "b2"), (3, "b3"), (None, "bn")]
    change_rows = []
    for i in range(60):
        aid = rnd.choice([1, 1, 1, 2, 5, None])
        at = T0 + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60, 7)) if rnd.random() > 0.05 else None
        change_rows.append((aid, f"c{i}", at))
    change_rows += [change_rows[3], (change_rows[4][0], "tie", change_rows[4][2])]
    rec_rows = []
    for i in range(300):
        aid = rnd.choice([1, 1, 1, 1, 2, 3, 4, 5, None])
        at = T0 + dt.timedelta(minutes=rnd.randrange(-600, 7 * 24 * 60, 5)) if rnd.random() > 0.02 else None
        rec_rows.append((i, aid, at))
    return base_rows, change_rows, rec_rows


def _expected_versions(base_rows, change_rows, rec_rows):
    distinct_changes = {c for c in change_rows if c[0] is not None and c[2] is not None}
    expected = []
    for rid, aid, t in rec_rows:
        if aid is None:
            continue
        times = [c[2] for c in distinct_changes if c[0] == aid and t is not None and c[2] <= t]
        if times:
            expected += [(rid, c[1]) for c in distinct_changes if c[0] == aid and c[2] == max(times)]
        else:
            expected += [(rid, b[1]) for b in base_rows if b[0] == aid]
    return expected


@pytest.mark.parametrize("block_seconds", [60, 3600, 86400 * 30])
def test_versions_at_hot_key_matches_brute_force_for_any_block_width(spark, block_seconds):
    base_rows, change_rows, rec_rows = _timeline(spark)
    base = spark.createDataFrame(base_rows, "athlete_id int, name string")
    changes = spark.createDataFrame(change_rows, "athlete_id int, name string, changed_at timestamp")
    records = spark.createDataFrame(rec_rows, "rid int, athlete_id int, timestamp timestamp")
    got = versions_at(records, base, changes, block_seconds=block_seconds).select("rid", "v_name").collect()
    same_rows(got, _expected_versions(base_rows, change_rows, rec_rows))


@pytest.mark.parametrize("block_seconds", [60, 3600, 86400 * 30])
def test_version_history_intervals_match_brute_force(spark, block_seconds):
    base_rows, change_rows, rec_rows = _timeline(spark, seed=5)
    base = spark.createDataFrame(base_rows, "athlete_id int, name string")
    changes = spark.createDataFrame(change_rows, "athlete_id int, name string, changed_at timestamp")
    got = version_history(base, changes, block_seconds=block_seconds)
    assert got.columns == ["athlete_id", "name", "version", "valid_from", "valid_to"]

    distinct_changes = {c for c in change_rows if c[0] is not None and c[2] is not None}
    expected = []
    for aid in {b[0] for b in base_rows} | {c[0] for c in distinct_changes}:
        if aid is None:
            continue
        times = sorted({c[2] for c in distinct_changes if c[0] == aid})
        first = times[0] if times else None
        expected += [(aid, b[1], 0, None, first) for b in base_rows if b[0] == aid]
        for n, t in enumerate(times, start=1):
            nxt = times[n] if n < len(times) else None
            expected += [(aid, c[1], n, t, nxt) for c in distinct_changes if c[0] == aid and c[2] == t]
    history = got.collect()
    same_rows(history, expected)

    # A range lookup on the history gives what the point-in-time join gives.
    lookup = []
    for rid, aid, t in rec_rows:
        if aid is None:
            continue
        for h in history:
            if h[0] == aid and (h[3] is None or (t is not None and h[3] <= t)) and (
                h[4] is None or t is None or t < h[4]
            ):
                if t is None and h[3] is not None:
                    continue
                lookup.append((rid, h[1]))
    same_rows(lookup, _expected_versions(base_rows, change_rows, rec_rows))


def test_versions_at_matches_brute_force(spark):
    base_rows = [(1, "base1"), (2, "base2"), (2, "base2"), (3, "base3")]
    change_rows = [(1, "c1a", T0), (1, "c1b", T0 + dt.timedelta(hours=2)), (1, "c1b2", T0 + dt.timedelta(hours=2)),
                   (1, "c1b2", T0 + dt.timedelta(hours=2)), (3, "c3", T0 + dt.timedelta(hours=5)), (9, "c9", T0)]
    rec_rows = [(i, aid, T0 + dt.timedelta(hours=h)) for i, (aid, h) in enumerate(
        [(1, -1), (1, 0), (1, 1), (1, 2), (1, 9), (2, 3), (3, 4), (3, 5), (None, 1), (4, 1)])]
    base = spark.createDataFrame(base_rows, "athlete_id int, name string")
    changes = spark.createDataFrame(change_rows, "athlete_id int, name string, changed_at timestamp")
    records = spark.createDataFrame(rec_rows, "rid int, athlete_id int, timestamp timestamp")
    got = versions_at(records, base, changes).select("rid", "v_name").collect()
    expected = []
    distinct_changes = set(change_rows)
    for rid, aid, t in rec_rows:
        if aid is None:
            continue
        times = [c[2] for c in distinct_changes if c[0] == aid and c[2] <= t]
        if times:
            expected += [(rid, c[1]) for c in distinct_changes if c[0] == aid and c[2] == max(times)]
        else:
            expected += [(rid, b[1]) for b in base_rows if b[0] == aid]
    same_rows(got, expected)


def test_versions_at_builds_the_timeline_of_records_once(spark):
    base = spark.createDataFrame([(1, "base")], "athlete_id int, name string")
    changes = spark.createDataFrame([(1, "new", T0)], "athlete_id int, name string, changed_at timestamp")
    records = spark.createDataFrame([(1, 1, T0), (2, 1, T0 - dt.timedelta(hours=1)), (3, 1, None)], "rid int, athlete_id int, timestamp timestamp")
    found = versions_at(records, base, changes)
    same_rows(found.select("rid", "v_name").collect(), [(1, "new"), (2, "base"), (3, "base")])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The records themselves, their time blocks, and their athletes for each use of the change times.
    assert plan.count("LogicalRDD [rid#") == 4


class _Failing(Sink):
    def __init__(self, failures: int, name: str) -> None:
        self.left, self.name, self.writes = failures, name, 0

    def write(self, df, batch_id):
        if self.left > 0:
            self.left -= 1
            raise OSError("made-up sink failure for the test")
        self.writes += 1


def test_retry_policy_counts_attempts_and_waits(spark):
    df = spark.range(1)
    waits = []
    policy = RetryPolicy(attempts=3, waits=(2.0, 4.0), sleep=waits.append)
    ok = write_with_retry(_Failing(2, "topic"), df, 0, 1, policy)
    assert (ok.attempts, ok.ok, waits) == (3, True, [2.0, 4.0])
    waits.clear()
    table = _Failing(0, "table")
    out = deliver_in_order(df, 0, 1, [_Failing(5, "topic"), table], policy)
    assert (out["topic"].attempts, out["topic"].ok, out["table"].ok, table.writes) == (3, False, False, 0)


def test_table_profile_counts_rows_and_columns(spark):
    tables = {"a": spark.range(5), "b": spark.createDataFrame([], "x int, y string")}
    got = audit.table_profile(tables, show=False).collect()
    same_rows(got, [("a", 5, 1, False), ("b", 0, 2, True)])


def test_prepare_dimension_drops_rows_without_both_measures(spark):
    rows = [(1, "Male", "180", "80"), (2, "Female", "", "60"), (3, None, "n/a", None), (4, "Male", " 81 ", "72,5")]
    bio = spark.createDataFrame(rows, "athlete_id int, sex string, height string, weight string")
    bio = bio.withColumn("name", F.lit("x")).withColumn("country_noc", F.lit("USA"))
    got = prepare_dimension(bio).select("athlete_id").collect()
    assert 1 in {r[0] for r in got} and 2 not in {r[0] for r in got} and 3 not in {r[0] for r in got}
