"""Athlete recovery by name and publishing of missing results, on rows made up for the tests."""

from __future__ import annotations

from podium.plans.results import find_athletes, split_by_known_athlete
from podium.plans.topics import publish_missing
from podium.session import work_folder
from podium.sources.topic import Topic, publish, read_topic


def test_athletes_are_found_by_name_and_then_by_country(spark):
    athletes = spark.createDataFrame(
        [(1, "Ann  Lee", "AAA"), (2, "Bo Ray", "AAA"), (3, "bo ray", "BBB"), (4, "Cy", "AAA"), (5, "Cy", "AAA"), (None, "Di", "AAA")],
        "athlete_id bigint, name string, country_noc string",
    )
    lost = spark.createDataFrame(
        [(10, " ann lee ", None, None), (11, "Bo Ray", "bbb", 99), (12, "Bo Ray", None, None), (13, "Cy", "AAA", None), (14, "Di", "AAA", None)],
        "result_id bigint, athlete string, country_noc string, athlete_id bigint",
    )
    found = {r.result_id: (r.found_id, r.outcome) for r in find_athletes(lost, athletes).collect()}
    assert found == {10: (1, "found"), 11: (3, "found"), 12: (None, "ambiguous"), 13: (None, "ambiguous"), 14: (None, "unknown")}


def test_only_results_that_no_record_states_are_published(spark):
    facts = spark.createDataFrame(
        [("AAA", "Row\"ing", 1, "Gold", 10), ("AAA", "Row\"ing", 1, "Gold", 10), ("AAA", "Judo", 2, None, 11), ("AAA", "Judo", None, None, 12)],
        "country_noc string, sport string, athlete_id bigint, medal string, result_id bigint",
    )
    stated = [
        ("10", '{"extra": 1, "medal": "Gold", "athlete_id": 1, "sport": "Row\\u0022ing", "country_noc": "AAA"}'),
        ("11", '{"country_noc":"AAA","sport":"Judo","athlete_id":"2","result_id":11}'),  # a quoted id is no id
        ("12", '{"country_noc":"AAA","sport":"Judo","athlete_id":"","result_id":12}'),
        (None, None),
    ]
    topic = Topic("results", path=work_folder(spark, "made-up-topic"))
    publish(spark.createDataFrame(stated, "key string, value string"), topic)
    before = read_topic(spark, topic).count()
    publish_missing(facts, read_topic(spark, topic), topic)
    keys = sorted(bytes(r.key).decode() for r in read_topic(spark, topic).collect() if r.key)
    assert keys == ["10", "11", "11", "12", "12"]
    publish_missing(facts, read_topic(spark, topic), topic)
    assert read_topic(spark, topic).count() == before + 2


def test_results_are_split_without_a_shuffle_of_whole_rows(spark):
    results = spark.createDataFrame([(1, 7, "a"), (1, 7, "a"), (2, None, "b"), (3, 8, "c")], "result_id long, athlete_id long, athlete string")
    athletes = spark.createDataFrame([(7,), (7,), (None,)], "athlete_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known, lost = split_by_known_athlete(results, athletes)
        assert sorted(r.result_id for r in known.collect()) == [1, 1] and sorted(r.result_id for r in lost.collect()) == [2, 3]
        for part in (known, lost):
            assert "hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
