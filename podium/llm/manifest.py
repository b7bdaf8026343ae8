"""A Merkle manifest of a table: one hash for all of it, and a short proof for every row.

Each row is a leaf. The leaves of a source, in order of their ids, are hashed in runs of sixteen,
level by level, to the source's root, and the roots of all sources likewise to the root of the
table. Whoever trusts that root can check a single row from the row and its proof alone.

A tree is cut into superblocks of 4096 nodes that are reduced on their own. The nodes above them form the
same kind of tree, only much smaller, so its proofs are found in the same way. Then every
superblock meets the proof of its top node: one task finishes the reduction of its rows, joins both parts of
their proofs and folds them up to the root. No task holds more than one superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.storage import stored

RUN = 16
HEX = 64

# Levels that a superblock is reduced by at once: 16 ** 3 nodes.
DEPTH = 3

NODE = "tree string, place bigint, size bigint, digest string, received string, id string"
PROVEN = "tree string, place bigint, id string, digest string, subroot string, root string, siblings array<string>, sides array<int>, folded_root string"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes in front so that no two rows read alike; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, depth: int) -> list[list[str]]:
    """The nodes of every level of a superblock, each level as the texts of its runs.

    A whole tree is reduced until one node remains. A part of a larger tree (of ``size`` nodes) goes through
    every level that a full superblock has, so that its top stands as high as its neighbours'.
    """
    levels = []
    while len(digests) > 1 if size <= RUN**depth else len(levels) < depth:
        runs = ["".join(digests[i : i + RUN]) for i in range(0, len(digests), RUN)]
        levels.append(runs)
        digests = [_digest(run) for run in runs]
    return [*levels, digests]


def _top(rows: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The node that a superblock reduces to, as a node of the tree above."""
    rows = rows.sort_values("place")
    size, first = int(rows["size"].iloc[0]), rows.iloc[0]
    top = _levels(list(rows["digest"]), size, depth)[-1][0]
    above = [[first["tree"], int(first["place"]) // RUN**depth, -(-size // RUN**depth), top, top, None]]
    return pd.DataFrame(above, columns=["tree", "place", "size", "digest", "received", "id"])


def _prove(rows: pd.DataFrame, tops: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Every node of a superblock with its proof, folded from what was received up to the root."""
    rows, top = rows.sort_values("place"), tops.iloc[0]
    levels = _levels(list(rows["digest"]), int(rows["size"].iloc[0]), depth)[:-1]
    outer, outer_sides = list(top["siblings"]), [int(s) for s in top["sides"]]
    proofs, places, folded = [], [], []
    for i, value in enumerate(rows["received"]):
        siblings, sides = [], []
        for runs in levels:
            i, side = divmod(i, RUN)
            siblings.append(runs[i][: HEX * side] + runs[i][HEX * (side + 1) :])
            sides.append(side)
        siblings, sides = siblings + outer, sides + outer_sides
        for text, side in zip(siblings, sides, strict=True):
            value = _digest(text[: HEX * side] + value + text[HEX * side :])
        proofs.append(siblings)
        places.append(sides)
        folded.append(value)
    out = rows[["tree", "place", "id", "digest"]]
    return out.assign(subroot=top["subroot"], root=top["root"], siblings=proofs, sides=places, folded_root=folded)


def _proven(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame], depth: int) -> DataFrame:
    """Nodes with their proofs; ``above`` gives the proofs of the trees' own roots.

    ``largest`` is the size of the largest tree. Every call leaves 4096 times fewer nodes to the next.
    """
    block_size = RUN**depth
    by_block = ["tree", F.floor(F.col("place") / block_size).alias("block")]
    tops = stored(nodes.groupBy(*by_block).applyInPandas(lambda rows: _top(rows, depth), NODE), "manifest-tops")
    outer = above(tops) if largest <= block_size else _proven(tops, -(-largest // block_size), above, depth)
    outer = outer.select("tree", F.col("place").alias("block"), "subroot", "root", "siblings", "sides")
    met = nodes.groupBy(*by_block).cogroup(outer.groupBy("tree", "block"))
    return met.applyInPandas(lambda rows, top: _prove(rows, top, depth), PROVEN)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree by ``order``, from 0, and the tree's ``size``.

    Rows are sorted in ranges of tree and order, so that a large tree spreads over many tasks. A row's place is
    its number within its range plus the rows that earlier ranges hold of its tree.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Written before use, since another run could draw other ranges.
    kept = stored(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-order")
    parts = kept.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return kept.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _source_proofs(subroots: DataFrame, depth: int) -> DataFrame:
    """Proofs of the sources' roots within the tree of the whole table."""
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", "received")
    nodes = _numbered(named, ["id"]).select("tree", "place", "size", "digest", "received", "id")

    def root(tops: DataFrame) -> DataFrame:
        nothing = [F.array().cast("array<string>").alias("siblings"), F.array().cast("array<int>").alias("sides")]
        return tops.select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"), *nothing)

    proven = _proven(nodes, nodes.count(), root, depth)
    return proven.select(F.col("id").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "root", "siblings", "sides")


def dataset_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
    source_column: str = "source",
    received: Mapping[str, str] | None = None,
    depth: int = DEPTH,
) -> DataFrame:
    """One row per row of ``docs``: id, ``leaf``, ``subroot``, ``root``, the proof, ``folded_root``.

    The proof has one entry per level from the leaf to the root: ``siblings`` holds the other digests of the
    run, joined in order, and ``sides`` how many of them stand before the own one. ``received`` names columns that
    hold a copy's values of some ``fields``; ``folded_root`` is the root that follows from the copy and the
    proof, and equals ``root`` only where the copy is intact. A task reduces 16 ** ``depth`` nodes; results don't depend on it.

    ``fields`` are hashed as :func:`row_digest` says; other columns are ignored. Leaves are ordered by id, NULL first, and
    rows of one id by their digest. A NULL source is a source of its own and comes first. An empty table has no rows and no root.
    """
    copy = [(received or {}).get(f, f) for f in fields]
    leaf = row_digest(fields)
    leaves = docs.select(
        # No source's name reads as the NULL one, and names keep their order.
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("key"),
        leaf.alias("digest"),
        (row_digest(copy) if received else leaf).alias("received"),
    )
    # Hashes are kept, since the search for ranges would read all texts once more.
    numbered = _numbered(stored(leaves, "manifest-leaves"), ["key", "digest"])
    nodes = numbered.select("tree", "place", "size", "digest", "received", F.col("key").cast("string").alias("id"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    proven = _proven(nodes, largest, lambda subroots: _source_proofs(subroots, depth), depth)
    key = F.col("id").cast(docs.schema[id_column].dataType).alias(id_column)
    return proven.select(key, F.col("digest").alias("leaf"), "subroot", "root", "siblings", "sides", "folded_root")
