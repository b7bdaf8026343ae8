"""The whole pipeline on made-up documents: what each stage keeps, and what ends up in sequences."""

import collections
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(words)) + "."


@pytest.fixture
def folder(spark, tmp_path):
    # The address is made up for the test.
    texts = [prose(k) for k in range(40)] + [prose(3) + " tail", "too short", None, "loop the loop " * 60, prose(90) + " write to jo@example.org now"]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_stages_take_effect_on_each_other(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert [f.name for f in docs.schema] == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == {*range(41), 44}
    assert set(kept["near-duplicates"]) == {*range(40), 44}
    clean = kept["personal data"][44]
    assert "example.org" not in clean.text and clean.n_chars == len(clean.text)
    assert set(kept["source mix"]) <= set(kept["personal data"])


def test_sequences_are_filled_without_gaps(spark, folder):
    places = collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert places
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
