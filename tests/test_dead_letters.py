"""Repair of made-up unusable records, against comparing every record with every result."""

import itertools

from podium.operators.matching import match_known_fields
from podium.plans.dead_letters import repair_records

FIELDS = ("country_noc", "sport", "athlete_id", "medal")


def test_matches_equal_all_pairs(spark):
    values = {"country_noc": ["A", "B", None], "sport": ["s", None], "athlete_id": [1, 2, None], "medal": [None, "Gold"]}
    rows = [(k, *r) for k in (1, 1, 2) for r in itertools.product(*values.values())]
    schema = "result_id bigint, country_noc string, sport string, athlete_id bigint, medal string"
    records, results = spark.createDataFrame([*rows, (None,) * 5], schema), spark.createDataFrame(rows[5::3], schema)
    every = set(rows[5::3])
    found = match_known_fields(records, results, "result_id", FIELDS).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        agree = {c for c in every if c[0] == r.result_id and all(v is None or v == c[i + 1] for i, v in enumerate(tuple(r)[1:5]))}
        assert r.matches == len(agree) and (tuple(r.match) in agree if agree else r.match is None)


def test_common_result_numbers_make_no_pairs(spark):
    # Both sides share one number. All pairs would be 4 * 10^8 rows.
    records = spark.range(20_000).selectExpr("1L AS result_id", "string(NULL) AS country_noc", "'s' AS sport", "id AS athlete_id", "string(NULL) AS medal")
    results = spark.range(20_000).selectExpr("1L AS result_id", "string(id % 7) AS country_noc", "'s' AS sport", "id + 5 AS athlete_id", "'Gold' AS medal")
    assert match_known_fields(records, results, "result_id", FIELDS).where("matches = 1").count() == 19_995


def test_what_a_payload_holds_decides(spark):
    facts = spark.createDataFrame(
        [("NOR", "Ski", 1, "Gold", 7), ("NOR", "Ski", 2, None, 7), ("NOR", None, 3, None, 8), ("NOR", "Ski", 4, None, 9)],
        "country_noc string, sport string, athlete_id bigint, medal string, result_id bigint",
    )
    payloads = {
        "quoted id": ("7", '{"athlete_id":"2","sport":"Ski"}', 2),
        "two results agree": ("7", '{"sport":"Ski"}', None),
        "no sport known": ("8", None, None),
        "key alone": ("9", '{"sport":', 4),
        "no plain key": ("r-9", None, None),
        "payload's number first": ("7", '{"result_id":9,"sport":null}', 4),
        "another type": ("9", '{"athlete_id":4.5}', None),
        "beyond 32 bits": ("9", '{"athlete_id":4294967300,"sport":"Ski"}', None),
        "no object": ("9", "[1]", 4),
        "empty": ("9", "", 4),
    }
    rows = [(k.encode(), None if v is None else v.encode(), name, 0, i) for i, (name, (k, v, _)) in enumerate(payloads.items())]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    found = {r.topic: r.athlete_id for r in repair_records(records, facts).collect()}
    assert found == {name: want for name, (_, _, want) in payloads.items()}
