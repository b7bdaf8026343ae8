"""Learned quality scores on made-up texts: held-out accuracy, odd rows and labels."""

import random

import numpy as np
import pyarrow as pa

from podium.llm import ranking

SCHEMA = "doc_id bigint, text string, score string, features string, _id string"


def made_up_texts(n):
    """Prose with full stops (good), and tables, shouting or loops of the same words (not good)."""
    rng = random.Random(3)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 150))]
        good = i % 3 > 0
        bad = rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(words[:5] * 20), "### ".join(words)])
        yield i, " ".join(words).capitalize() + "." if good else bad, int(good)


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_texts(600))
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2], "doc_id bigint, quality int")
    model = ranking.learn_from_labels(docs, labels, options=ranking.RankingOptions(sample=60))
    again = ranking.learn_from_labels(docs.repartition(7), labels, options=ranking.RankingOptions(sample=60))
    assert np.allclose(model.weights, again.weights)
    scores = {r.doc_id: r.score for r in ranking.score_documents(docs, model).collect()}
    right = [(scores[i] >= 0.3) == (q == 1) for i, _, q in rows if i % 2 == 0]
    assert sum(right) / len(right) > 0.97


def test_odd_texts_and_labels(spark, documents, empty):
    labels = spark.createDataFrame([(3, 1), (3, 1), (3, 0), (None, 1), (7, None), (14, 0), (15, 0), (999, 1), (20, 1)], "doc_id bigint, quality int")
    model = ranking.learn_from_labels(documents, labels)
    scored = ranking.score_documents(documents, model).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)
    by_id = {r.doc_id: r.score for r in scored}
    assert by_id[0] == by_id[1] and by_id[3] == by_id[4] and by_id[7] == by_id[8]
    assert ranking.score_documents(empty, model).count() == 0
    for side in (0, 1):
        one_side = ranking.learn_from_labels(documents, labels.where(f"doc_id > 10 AND quality = {side}"))
        assert all((r.score >= 0.3) == bool(side) for r in ranking.score_documents(documents, one_side).collect())
    assert np.all(ranking.learn_from_labels(empty, labels).weights == 0)


def test_transitions_stay_within_a_text():
    apart, joined = ranking.text_features(pa.array(["ab", "CD", None, ""])), ranking.text_features(pa.array(["abCD"]))
    lower_upper = 1
    assert apart[:, lower_upper].sum() == 0 and joined[0, lower_upper] > 0 and not apart[2:].any()


def test_every_labelled_text_is_learned_from(spark):
    rows = list(made_up_texts(200))
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    options = ranking.RankingOptions(sample=5)
    whole = ranking.learn_from_labels(docs, labels, options=options)
    # Beyond the rivals, one more labelled document still changes what is learned.
    for left_out in (rows[-1][0], rows[-2][0], rows[-3][0]):
        assert not np.allclose(whole.weights, ranking.learn_from_labels(docs, labels.where(f"doc_id <> {left_out}"), options=options).weights, atol=1e-9)


def test_the_parting_strength_weighs_both_sides_alike(spark):
    rng = np.random.default_rng(1)
    for bad, good in ((rng.normal(0, 1, 300), rng.normal(1, 1, 90)), (np.array([1.0, 2.0]), np.array([4.0])), (np.ones(3), np.ones(2))):
        rows = [(0, float(v)) for v in bad] + [(1, float(v)) for v in good]
        found = ranking.parting_strength(spark.createDataFrame(rows, "good int, strength double"), len(bad), len(good))
        values = np.sort(np.concatenate([np.repeat(bad, len(good)), np.repeat(good, len(bad))]))
        median = values[len(values) // 2 - 1]
        assert found == (max(values[values < median], default=median) + median) / 2
