"""Manifests against the tree built in one piece, on made-up rows with odd values."""

import hashlib

import pytest

from podium.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, copy string, place string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text="text"):
    values = [row[c] for c in FIELDS[:-1]] + [row[text]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def reduce(digests):
    """(root, per node its (siblings, side) level by level)."""
    proofs, where = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, i in enumerate(where):
            run = digests[i // 16 * 16 : i // 16 * 16 + 16]
            proofs[k].append(("".join(run[: i % 16] + run[i % 16 + 1 :]), i % 16))
        digests = [digest("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
        where = [i // 16 for i in where]
    return digests[0], proofs


def whole_tree(rows):
    """(id, leaf, subroot, root, siblings, sides) of every row."""
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r), r["doc_id"]) for r in rows if r["source"] == s), key=lambda x: x[:3])
        trees.append((own, *reduce([x[2] for x in own])))
    root, above = reduce([t[1] for t in trees])
    for (own, subroot, proofs), outer in zip(trees, above, strict=True):
        for (_, _, own_leaf, doc_id), proof in zip(own, proofs, strict=True):
            path = proof + outer
            yield doc_id, own_leaf, subroot, root, [s for s, _ in path], [k for _, k in path]


def made_up_rows(sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = None if n % 11 == 3 else "É" * (n % 7) + f"Text {n}"
            rows.append((n * 3 % 7919, source, None if n % 5 == 0 else "en", n, text, text and text.lower() if n % 4 == 0 else text, "x", "y"))
            n += 1
    return rows


@pytest.mark.parametrize("depth", [manifest.DEPTH, 1])
def test_proofs_match_the_tree_in_one_piece(spark, depth):
    # With superblocks of one run only, the trees need several exchanges.
    sizes = {None: 1, "": 16, "b": 17, "a": 700, "é": 33, "Z": 2} | {f"s{k:02}": 1 for k in range(20)}
    rows = [*made_up_rows(sizes), (None, "a", None, None, None, None, "x", "y"), (5, "b", "en", 1, "same id", "same id", "x", "y")]
    rows += [rows[-1]]
    df = spark.createDataFrame(rows, SCHEMA)
    found = manifest.dataset_manifest(df, received={"text": "copy"}, depth=depth).collect()
    as_dicts = [dict(zip(df.columns, r, strict=True)) for r in rows]
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, list(r.siblings), list(r.sides)) for r in found)
    assert got == sorted((str(i), *rest) for i, *rest in whole_tree(as_dicts))
    intact = {leaf(r): leaf(r) == leaf(r, "copy") for r in as_dicts}
    assert {r.leaf: r.folded_root == r.root for r in found} == intact and not all(intact.values())


def test_empty_table(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
