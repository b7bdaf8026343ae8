"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.messages import composite_key, decode_payload, encode_json, is_json_object, key_as_id
from podium.functions.numeric import read_number, reads_as_number
from podium.functions.text import clean_text


def _one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_clean_text_keeps_only_the_allowed_characters(spark):
    values = ["José Ñúñez-O'Brien", "a\\b\"c", "", None, "日本 2024!", "Smith, J."]
    got = [r[0] for r in _one_col(spark, values).select(clean_text("v")).collect()]
    assert got == ["JosezO'Brien", "a\\b\"c", "", None, "2024", "Smith,J."]


def test_clean_text_judges_every_character_alike(spark):
    kept = "".join(c for c in map(chr, range(128)) if c.isalnum() or c in ",.\\\"'")
    every = "".join(map(chr, range(128)))
    df = _one_col(spark, [every, every + "é٣😀", "\0", "٣"])
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [kept, kept, "", ""]
    broken = F.lit(bytearray(b"a \xff b")).cast("string")  # not UTF-8, made up for the test
    assert df.select(clean_text(broken)).first()[0] == "ab"


def test_clean_text_null_token(spark):
    got = [r[0] for r in _one_col(spark, [None, "x y"]).select(clean_text("v", null_token="None")).collect()]
    assert got == ["None", "xy"]


def test_read_number_accepts_plain_decimals_and_nan_only(spark):
    values = [" 1.5 ", "170", "-.5", "+3.", "nan", "NaN", "1e5", "70f", "inf", "", "1,5", "170-180", None, "0x10"]
    got = [r[0] for r in _one_col(spark, values).select(read_number("v", "double")).collect()]
    assert got[:4] == [1.5, 170.0, -0.5, 3.0]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6:] == [None] * 8
    flags = [r[0] for r in _one_col(spark, ["12", "x", None]).select(reads_as_number("v")).collect()]
    assert flags == [True, False, None]


def test_key_as_id_reads_digits_only(spark):
    values = ["123", "007", "12a", "-1", "99999999999999999999", "", None]
    got = [r[0] for r in _one_col(spark, values).select(key_as_id(F.col("v"))).collect()]
    assert got == [123, 7, None, None, None, None, None]


def test_decode_payload_is_permissive(spark):
    values = [
        '{"athlete_id": 5, "sport": "Judo", "medal": null, "country_noc": "FRA", "result_id": 9, "extra": 1}',
        '{"athlete_id": "5", "sport": 3}',
        '{"athlete_id": 3000000000}',
        '{"athlete_id": 1.5}',
        "[1, 2]",
        "not json",
        None,
    ]
    df = _one_col(spark, values).select(decode_payload(F.col("v")).alias("p"), is_json_object(F.col("v")).alias("obj"))
    rows = df.select("p.athlete_id", "p.sport", "p.result_id", "obj").collect()
    assert tuple(rows[0]) == (5, "Judo", 9, True)
    assert rows[1]["athlete_id"] is None and rows[1]["obj"] is True
    assert rows[2]["athlete_id"] is None and rows[3]["athlete_id"] is None
    assert [r["obj"] for r in rows[4:6]] == [False, False]
    assert rows[6]["athlete_id"] is None and not rows[6]["obj"]


def test_encode_json_leaves_out_null_fields_and_keys_join_parts(spark):
    df = spark.createDataFrame([("a", None, 1), ("b", "x", None)], "s string, m string, n int")
    got = [tuple(r) for r in df.select(
        encode_json(["s", "m", "n"]), composite_key(["s", "m"], "_"), composite_key(["s", "m"], "|", null_token="None")
    ).collect()]
    assert got == [('{"s":"a","n":1}', None, "a|None"), ('{"s":"b","m":"x"}', "b_x", "b|x")]
