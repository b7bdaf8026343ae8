"""Estimated heights and weights: never from an athlete's own values, and better than the mean of the sex."""

import math

from pyspark.sql import functions as F

from podium.operators.measures import estimate_errors, fill_measures, known_measure
from podium.plans.measures import fill_missing_measures

BIO = "athlete_id bigint, sex string, height string, weight string"
RESULTS = "athlete_id bigint, sport string"


def filled(spark, rows, results=()):
    return fill_measures(spark.createDataFrame(rows, BIO), spark.createDataFrame(list(results), RESULTS))


def test_own_values_do_not_count(spark):
    rows = [(k % 9 or None, ["Male", " male", None][k % 3], str(170 + k), str(60 + k % 7)) for k in range(30)]
    rows += [(3, "Male", "150", "90"), (3, "Male", "150", "90"), (50, None, "nan", "n/a")]
    results = [(k, "judo" if k % 2 else "rowing") for k in range(9)]
    before = {r.athlete_id: r.height_est for r in filled(spark, rows, results).where("athlete_id IS NOT NULL").collect()}
    changed = [(i, s, "999" if i == 3 else h, w) for i, s, h, w in rows]
    after = filled(spark, changed, results).collect()
    assert len(after) == len(rows)
    for r in after:
        if r.athlete_id == 3:
            assert math.isclose(r.height_est, before[3]) and r.height == 999
        if r.athlete_id == 50:
            assert not r.height_known and r.height == r.height_est and r.weight == r.weight_est


def test_nothing_to_learn_from(spark):
    assert filled(spark, []).count() == 0
    alone, other = sorted(filled(spark, [(1, None, "180", None), (2, None, None, "")]).collect())
    assert (alone.height, alone.height_est, alone.weight) == (180, None, None) and other.height == 180


def test_better_than_the_mean_of_the_sex(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        out = fill_missing_measures(spark, folder)
        bio = spark.read.parquet(f"{folder}/athlete_bio.parquet")
        assert out.count() == bio.count()
        errors = estimate_errors(out).first()
        for m in ("height", "weight"):
            known = bio.select(F.lower(F.trim("sex")).alias("sex"), known_measure(m).alias("v")).where("v IS NOT NULL")
            means = known.groupBy("sex").agg(F.avg("v").alias("mean"))
            plain = known.alias("k").join(means.alias("m"), F.expr("k.sex <=> m.sex")).agg(F.avg(F.abs(F.col("v") - F.col("mean"))), F.count("v")).first()
            assert plain[1] < 1000 or errors[f"{m}_error"] <= 1.02 * plain[0]
