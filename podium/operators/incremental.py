"""Which groups of the statistics a change touches, and what it adds to them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.stats import FACT_GROUP, group_stats, merge_partials
from podium.schema import ATHLETE_KEY, GROUP_KEYS


def among_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str] = GROUP_KEYS, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``groups`` (``left_anti``: do not occur); NULL equals NULL."""
    named = groups.select(*[F.col(k).alias(f"_group_{k}") for k in keys]).distinct()
    return df.join(named, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]), how)


def touched_groups(facts: DataFrame, before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
    """Groups that hold a joined row of a ``changed`` athlete before or after the change.

    ``before`` and ``after`` are the prepared dimension, ``changed`` has the athletes' ids. Only
    results of these athletes are joined.
    """
    sexes = before.select(ATHLETE_KEY, "sex").unionByName(after.select(ATHLETE_KEY, "sex"))
    moved = sexes.join(changed.select(ATHLETE_KEY), ATHLETE_KEY, "left_semi").distinct()
    return facts.select(ATHLETE_KEY, *FACT_GROUP).join(moved, ATHLETE_KEY).select(*GROUP_KEYS).distinct()


def stats_of_groups(facts: DataFrame, dim: DataFrame, groups: DataFrame, as_of: _dt.datetime | str | None) -> DataFrame:
    """Extended statistics of ``groups`` alone; results of other sports, medals and countries are left out before the join."""
    own = among_groups(facts, groups, FACT_GROUP)
    return among_groups(group_stats(own, dim, as_of=as_of), groups)


def stats_of_new_rows(
    old_facts: DataFrame, new_facts: DataFrame, old_dim: DataFrame, new_dim: DataFrame, as_of: _dt.datetime | str | None
) -> DataFrame:
    """Extended statistics of the joined rows that new results and new athlete rows add.

    These are new results with any athlete row, and old results with new athlete rows.
    """
    added = group_stats(new_facts, old_dim.unionByName(new_dim), as_of=as_of)
    return merge_partials(added.unionByName(group_stats(old_facts, new_dim, as_of=as_of)), as_of=as_of)


def row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes (``hash_a``, ``hash_b``) that stand for a whole row; they tell NULL from other values."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    return [F.xxhash64(F.lit(salt), nulls, *df.columns).alias(f"hash_{salt}") for salt in ("a", "b")]


def unseen_rows(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct ``rows``, with their hashes, that are not among the hashes in ``seen``.

    The hashes of the new rows are the small side: ``seen`` is read once and only what matches
    goes on, so that a small delivery does not shuffle the hashes of everything stored.
    """
    hashes = ["hash_a", "hash_b"]
    new = rows.select("*", *row_hashes(rows)).dropDuplicates(hashes)
    known = seen.join(new.select(*hashes), hashes, "left_semi")
    return new.join(known, hashes, "left_anti").select(*rows.columns, *hashes)
