"""Estimates of missing heights and weights from what else is known of an athlete.

An estimate is a mean over ever narrower groups: everybody, the same sex, also a similar other measure,
also the same main sport. Each narrower mean is drawn towards the wider one, the more so the fewer
values it has. All of them are sums over athletes, so an athlete's own values can be taken out again
and nobody is estimated from themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.numeric import read_number, trimmed
from podium.schema import MEASURES

#: The wider group's mean counts like so many values.
DRAWN_BY = 200.0
#: Widths of the classes in which the other measure tells athletes apart, in cm and kg.
CLASS_WIDTHS = {"height": 5.0, "weight": 5.0}


def known_measure(text: str) -> Column:
    """The measure as a finite decimal number; NULL for everything else."""
    value = read_number(text, "double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def main_sports(results: DataFrame) -> DataFrame:
    """(athlete_id, sport): the sport in which each athlete has most results; the first by name in a tie."""
    named = results.where("athlete_id IS NOT NULL AND sport IS NOT NULL")
    counted = named.groupBy("athlete_id", F.lower(trimmed("sport")).alias("sport")).count()
    return counted.groupBy("athlete_id").agg(F.min_by("sport", F.struct(-F.col("count"), "sport")).alias("sport"))


def _estimate(people: DataFrame, measure: str, other: str) -> DataFrame:
    """(person columns, ``<measure>_est``); the estimate is NULL if nobody else has a known value."""
    own_sum, own_n, estimate = F.col(f"{measure}_sum"), F.col(f"{measure}_n"), F.col("estimate")
    similar = F.coalesce(F.floor(F.col(f"{other}_sum") / F.nullif(F.col(f"{other}_n"), F.lit(0)) / CLASS_WIDTHS[other]), F.lit(-1))
    people = people.withColumn("similar", similar)
    # All groups are summed from the narrowest ones, so people are read twice however many there are.
    cells = people.groupBy("sex", "similar", "sport").agg(F.sum(own_sum).alias("cell_sum"), F.sum(own_n).alias("cell_n"))
    total = cells.agg(F.sum("cell_sum"), F.sum("cell_n")).first()
    others = F.lit(total[1] or 0) - own_n
    out = people.withColumn("estimate", F.when(others > 0, (F.lit(total[0] or 0.0) - own_sum) / others))
    for keys in (["sex"], ["sex", "similar"], ["sex", "similar", "sport"]):
        groups = cells.groupBy(*keys).agg(F.sum("cell_sum").alias("all_sum"), F.sum("cell_n").alias("all_n"))
        drawn = (F.col("all_sum") - own_sum + DRAWN_BY * estimate) / (F.col("all_n") - own_n + DRAWN_BY)
        out = out.join(groups, keys).withColumn("estimate", drawn).drop("all_sum", "all_n")
    return out.drop("similar").withColumnRenamed("estimate", f"{measure}_est")


def fill_measures(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """One row per athlete row with its height and weight, estimated where they are missing.

    Adds whether each was known, and the estimates for known ones too. All rows of an athlete share
    their estimates; a row without an athlete id stands for somebody of its own.
    """
    rows = athletes.select("athlete_id", F.lower(trimmed("sex")).alias("sex"), *[known_measure(m).alias(m) for m in MEASURES])
    sums = [x for m in MEASURES for x in (F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n"))]
    named = rows.where("athlete_id IS NOT NULL").groupBy("athlete_id").agg(F.min("sex").alias("sex"), *sums)
    named = named.join(main_sports(results), "athlete_id", "left")
    unnamed = rows.where("athlete_id IS NULL").select(
        "athlete_id",
        "sex",
        *[x for m in MEASURES for x in (F.coalesce(m, F.lit(0.0)).alias(f"{m}_sum"), F.col(m).isNotNull().cast("bigint").alias(f"{m}_n"))],
        F.lit(None).cast("string").alias("sport"),
    )
    people = named.unionByName(unnamed).withColumns({k: F.coalesce(k, F.lit("")) for k in ("sex", "sport")})
    people = _estimate(_estimate(people, "height", "weight"), "weight", "height")
    estimates = [f"{m}_est" for m in MEASURES]
    by_athlete = rows.where("athlete_id IS NOT NULL").join(people.select("athlete_id", *estimates), "athlete_id")
    alone = people.where("athlete_id IS NULL").select("athlete_id", *[F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sum")).alias(m) for m in MEASURES], *estimates)
    return by_athlete.select(alone.columns).unionByName(alone).select(
        "athlete_id",
        *[F.coalesce(m, f"{m}_est").alias(m) for m in MEASURES],
        *[F.col(m).isNotNull().alias(f"{m}_known") for m in MEASURES],
        *estimates,
    )


def estimate_errors(filled: DataFrame) -> DataFrame:
    """One row with the mean absolute difference between known values and their estimates, per measure."""
    return filled.agg(*[F.avg(F.when(F.col(f"{m}_known"), F.abs(F.col(m) - F.col(f"{m}_est")))).alias(f"{m}_error") for m in MEASURES])
