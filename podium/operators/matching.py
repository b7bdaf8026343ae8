"""Matching of partly filled records: a missing field agrees with anything."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_known_fields(records: DataFrame, candidates: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``records`` with the candidates of the same ``key`` that agree with every field they hold.

    ``matches`` is the number of different agreeing candidates, ``match`` one of them (a struct of key and
    fields). NULL in a record's field agrees with anything; a NULL key agrees with nothing.

    Records are not compared with candidates one by one. Candidates are counted once for each choice of
    fields that some record may hold, so each record looks up a single row, however many rows share its key.
    """
    columns = [key, *fields]
    wanted = records.select(key).where(F.col(key).isNotNull()).distinct()
    known = candidates.select(*columns).join(wanted, key, "left_semi").distinct()
    choices = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(fields) - 1)))
    bits = {f: F.col("_held").bitwiseAND(F.lit(1 << i)) != 0 for i, f in enumerate(fields)}
    spread = known.select("*", choices.alias("_held"))
    # A candidate without a value can't agree with a record that has one.
    usable = reduce(Column.__and__, [~bit | F.col(f).isNotNull() for f, bit in bits.items()])
    shown = [F.when(bit, F.col(f)).alias(f"_at_{f}") for f, bit in bits.items()]
    counted = (
        spread.where(usable)
        .groupBy(F.col(key).alias(f"_at_{key}"), "_held", *shown)
        .agg(F.count(F.lit(1)).alias("matches"), F.first(F.struct(*columns)).alias("match"))
    )
    held = reduce(Column.__add__, [F.when(F.col(f).isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(fields)])
    asked = records.withColumn("_holds", held)
    same = [F.col(key) == F.col(f"_at_{key}"), F.col("_holds") == F.col("_held"), *[F.col(f).eqNullSafe(F.col(f"_at_{f}")) for f in fields]]
    found = asked.join(counted, reduce(Column.__and__, same), "left")
    return found.select(*records.columns, F.coalesce("matches", F.lit(0)).alias("matches"), "match")
