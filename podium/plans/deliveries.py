"""Lake jobs that only do what a change asks for, and show readers each change as a whole.

* :func:`refresh_release` rebuilds all layers and releases them together.
* :func:`take_delivery` adds new files: bronze keeps each delivery, silver gains only rows not seen
  before, and gold merges what they add into the groups they touch.
* :func:`apply_athlete_changes` replaces athlete rows and recomputes the groups they touch.

Gold is stored in buckets of groups. A job rewrites the buckets that hold touched groups; all other
files, and untouched groups with their timestamps, stay as they were written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.changes import apply_changes
from podium.operators.cleaning import clean_string_columns, prepare_dimension
from podium.operators.incremental import among_groups, stats_of_groups, stats_of_new_rows, touched_groups, unseen_rows
from podium.operators.stats import group_stats, merge_partials
from podium.plans.lake import ATHLETES, DEFAULT, FACTS, GOLD_TABLE, LakeOptions, clean_and_dedup, gold_stats
from podium.plans.sql_text import DIMENSION_CTE, duck_number
from podium.schema import GROUP_KEYS
from podium.session import work_folder
from podium.sources.releases import ReleasedLake, StoredTable
from podium.sources.tables import read_table, written

GOLD = ("gold", GOLD_TABLE)

# Report times of the first build and of the later change, fixed so that reruns are reproducible.
BUILT_AT = "2026-08-01 00:00:00+00:00"
CHANGED_AT = "2026-08-17 00:00:00+00:00"

# Parts that gold is stored in. More parts mean less to rewrite for a small change, and more files.
GOLD_BUCKETS = 32


def _bucket(buckets: int) -> Column:
    # Hashes skip NULLs, so each key is hashed by itself.
    return F.pmod(F.hash(*[F.coalesce(F.xxhash64(k), F.lit(0)) for k in GROUP_KEYS]), F.lit(buckets))


def write_gold(lake: ReleasedLake, stats: DataFrame, buckets: int = GOLD_BUCKETS) -> StoredTable:
    """Write whole gold statistics in buckets, for a later release."""
    return lake.write_parts(stats.withColumn("bucket", _bucket(buckets)), *GOLD, "bucket")


def replace_groups(lake: ReleasedLake, groups: DataFrame, fresh: DataFrame, buckets: int = GOLD_BUCKETS) -> StoredTable:
    """Gold with ``groups`` replaced by their ``fresh`` rows, or gone where they have none."""
    gold = lake.tables()[GOLD]
    touched = {f"bucket={r[0]}" for r in groups.select(_bucket(buckets)).distinct().collect()}
    kept = among_groups(lake.load(gold.only(touched)), groups, how="left_anti")
    return gold.updated(write_gold(lake, kept.unionByName(fresh), buckets), dropped=touched)


def refresh_release(
    lake: ReleasedLake,
    tables: Mapping[str, DataFrame],
    options: LakeOptions = DEFAULT,
    before_gold: Callable[[], None] | None = None,
) -> int:
    """Rebuild bronze, silver and gold from ``tables`` and release them together.

    If any step fails, readers keep the last release; running the job again starts it anew.
    ``before_gold`` is called once silver is written, for example to check it and stop the job.
    """
    bronze = {n: lake.write(df, "bronze", n) for n, df in tables.items()}
    silver = {n: lake.write(clean_and_dedup(lake.load(t), options), "silver", n) for n, t in bronze.items()}
    if before_gold is not None:
        before_gold()
    gold = write_gold(lake, gold_stats(lake.load(silver[FACTS]), lake.load(silver[ATHLETES]), options))
    changed = {("bronze", n): t for n, t in bronze.items()} | {("silver", n): t for n, t in silver.items()}
    return lake.release({**changed, GOLD: gold})


def take_delivery(lake: ReleasedLake, name: str, tables: Mapping[str, DataFrame], options: LakeOptions = DEFAULT) -> int:
    """Take new rows of some ``tables`` through all layers, without redoing earlier deliveries.

    ``name`` labels the delivery; the same name again replaces that delivery in bronze. Rows that silver
    already holds, from this or an earlier delivery, count once. Groups that gain no joined row stay as they are.
    """
    stored, changed = lake.tables(), {}
    old, new = {}, {}
    for table in (FACTS, ATHLETES):
        before = stored.get(("silver", table))
        if table in tables:
            bronze = lake.write(tables[table], "bronze", table, part=name)
            cleaned = clean_string_columns(lake.load(bronze), options.exclude_from_cleaning, options.null_token)
            index = stored.get(("index", table))
            seen = lake.load(index) if index else lake.spark.createDataFrame([], "hash_a bigint, hash_b bigint")
            fresh = written(unseen_rows(cleaned, seen), "new-rows")
            part = f"{name}-{len(before.parts) if before else 0}"
            silver = lake.write(fresh.select(*cleaned.columns), "silver", table, part)
            hashes = lake.write(fresh.select("hash_a", "hash_b"), "index", table, part)
            for layer, old_table, added in (("bronze", stored.get(("bronze", table)), bronze), ("silver", before, silver), ("index", index, hashes)):
                changed[(layer, table)] = old_table.updated(added) if old_table else added
            new[table] = lake.load(silver)
        # A table that this delivery or all earlier ones lack has no rows there.
        some = new.get(table)
        if some is None and before is None:
            raise ValueError(f"the first delivery has to bring {table}")
        old[table] = lake.load(before) if before else some.limit(0)
        new.setdefault(table, old[table].limit(0))
    dims = [prepare_dimension(t[ATHLETES], options.measure_type) for t in (old, new)]
    added = written(stats_of_new_rows(old[FACTS], new[FACTS], *dims, as_of=options.as_of), "gold-added")
    if GOLD in stored:
        earlier = among_groups(lake.load(stored[GOLD]), added)
        merged = merge_partials(earlier.unionByName(added), as_of=options.as_of)
        changed[GOLD] = replace_groups(lake, added.select(*GROUP_KEYS), merged)
    else:
        changed[GOLD] = write_gold(lake, added)
    return lake.release(changed)


def apply_athlete_changes(lake: ReleasedLake, changes: DataFrame, as_of: _dt.datetime | str | None = None) -> int:
    """Put each changed athlete's latest rows in place of the old ones and bring gold in line.

    Athletes and gold are released together. Recomputed groups carry ``as_of``, also where their numbers come out the same.
    """
    facts, athletes = lake.read("silver", FACTS), lake.read("silver", ATHLETES)
    after = lake.write(apply_changes(athletes, changes).select(*athletes.columns), "silver", ATHLETES)
    before_dim, after_dim = prepare_dimension(athletes), prepare_dimension(lake.load(after))
    groups = written(touched_groups(facts, before_dim, after_dim, changes), "touched-groups")
    gold = replace_groups(lake, groups, stats_of_groups(facts, after_dim, groups, as_of))
    return lake.release({("silver", ATHLETES): after, GOLD: gold})


def gold_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold statistics after the change feed is applied to a lake that was built without it."""
    lake = ReleasedLake(spark, work_folder(spark, "gold_after_changes"))
    # The given tables are silver as they are, so the release names their own folders.
    tables = {n: read_table(spark, tables_dir, n) for n in (FACTS, ATHLETES)}
    silver = {("silver", n): StoredTable(df.schema, {"all": f"{tables_dir}/{n}.parquet"}) for n, df in tables.items()}
    built = group_stats(tables[FACTS], prepare_dimension(tables[ATHLETES]), as_of=BUILT_AT)
    lake.release({**silver, GOLD: write_gold(lake, built)})
    apply_athlete_changes(lake, read_table(spark, tables_dir, "bio_changes"), CHANGED_AT)
    return lake.read(*GOLD)


GOLD_AFTER_CHANGES_SQL = f"""WITH {DIMENSION_CTE},
latest AS (SELECT DISTINCT c.* FROM bio_changes c
           WHERE changed_at = (SELECT MAX(m.changed_at) FROM bio_changes m WHERE m.athlete_id = c.athlete_id)),
after AS (SELECT athlete_id, sex, height, weight FROM dim
          WHERE athlete_id IS NULL OR athlete_id NOT IN (SELECT athlete_id FROM bio_changes)
          UNION ALL
          SELECT * FROM (SELECT athlete_id, sex, {duck_number('height')} AS height, {duck_number('weight')} AS weight FROM latest)
          WHERE height IS NOT NULL AND weight IS NOT NULL),
touched AS (SELECT DISTINCT r.sport, r.medal, d.sex, r.country_noc
            FROM athlete_event_results r
            JOIN (SELECT athlete_id, sex FROM dim UNION SELECT athlete_id, sex FROM after) d ON r.athlete_id = d.athlete_id
            WHERE r.athlete_id IN (SELECT athlete_id FROM bio_changes)),
g AS (SELECT r.sport, r.medal, d.sex, r.country_noc, COUNT(*) AS total_athletes,
             AVG(d.height) AS avg_height, AVG(d.weight) AS avg_weight,
             MIN(d.height) AS min_height, MAX(d.height) AS max_height,
             MIN(d.weight) AS min_weight, MAX(d.weight) AS max_weight
      FROM athlete_event_results r JOIN after d ON r.athlete_id = d.athlete_id
      GROUP BY r.sport, r.medal, d.sex, r.country_noc)
SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM touched t
                              WHERE t.sport IS NOT DISTINCT FROM g.sport AND t.medal IS NOT DISTINCT FROM g.medal
                                AND t.sex IS NOT DISTINCT FROM g.sex AND t.country_noc IS NOT DISTINCT FROM g.country_noc)
            THEN TIMESTAMP '{CHANGED_AT[:19]}' ELSE TIMESTAMP '{BUILT_AT[:19]}' END AS timestamp
FROM g"""
