"""Quality scores learned from preferences between documents.

A pairwise (Bradley-Terry) model: each document has a strength, a weighted sum of measures of its
text, and the chance that one document is preferred to another is the logistic function of the
difference of their strengths. The weights are learned by logistic loss on feature differences.

The measures describe a text's texture, not its words: which kinds of character follow which, how
long its words are, how much of it repeats. They carry over to sources and languages never seen.

Learning takes every labelled document. Its measures are stored once, and each step of the learning is
one pass over them whose sums are added up. Scoring is one pass over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.quality import repeated
from podium.llm.storage import stored
from podium.llm.words import mix, span_hashes, text_slices, window_hashes, word_spans
from podium.sources.tables import read_table

#: Kinds of character. Bytes of no kind, those of non-ASCII letters among them, are a kind of their own.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
    b".", b",;:", b"!?", b"#*$%&@~^+=", b"|<>\\{}[]", b"'\"()-_/`",
)
_KIND_OF = np.full(256, len(KINDS), np.int64)
for _number, _members in enumerate(KINDS):
    _KIND_OF[list(_members)] = _number
_N_KINDS = len(KINDS) + 1
N_FEATURES = _N_KINDS * _N_KINDS + 5


@dataclass(frozen=True)
class RankingOptions:
    """How much is learned from, and where the line is drawn.

    Every labelled document is compared with ``rivals`` of the other side. They are drawn from at most
    ``sample`` documents of that side, chosen by a hash of their ids, which every task holds.
    ``at_threshold`` is the score given to the strength that parts the two sides.
    """

    sample: int = 4000
    rivals: int = 8
    penalty: float = 3.0
    steps: int = 12
    at_threshold: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class Ranking:
    """A learned model: ``weights`` of the features, and the strength that is scored ``at_threshold``."""

    weights: np.ndarray
    threshold: float
    at_threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1: the chance to be preferred to a document at the threshold, shifted to ``at_threshold``."""
        odds = np.log(self.at_threshold / (1 - self.at_threshold))
        # Rows are summed one by one: a matrix product may round equal rows differently.
        strengths = (features * self.weights).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(strengths - self.threshold + odds, -30, 30)))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures per text; a NULL or empty text has only zeros."""
    parts = [np.zeros((0, N_FEATURES))]
    for _, data, offsets in text_slices(texts):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        row = np.repeat(np.arange(n), sizes)
        kinds = _KIND_OF[data]
        pairs = (row[:-1] * _N_KINDS + kinds[:-1]) * _N_KINDS + kinds[1:]
        counts = np.bincount(pairs[row[:-1] == row[1:]], minlength=n * _N_KINDS**2).reshape(n, -1)
        starts, ends = word_spans(data, offsets)
        words, cuts = span_hashes(data, starts, ends, lower=True), np.searchsorted(starts, offsets)
        n_words = np.maximum(np.diff(cuts), 1)
        again = [[repeated(window_hashes(words[a:b], k)).sum() for k in (1, 3, 8)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        shares = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
        # Long texts repeat single words by nature, so the logarithm of the length stands beside the shares.
        others = np.column_stack([np.array(again) / n_words[:, None], np.log1p(np.diff(cuts)) / 10, np.minimum(sizes / n_words / 20, 2)])
        parts.append(np.hstack([shares, others]))
    return np.vstack(parts)


def _matrix(features: pa.Array | list[bytes]) -> np.ndarray:
    values = features.to_pylist() if isinstance(features, pa.Array) else features
    return np.frombuffer(b"".join(values), np.float32).reshape(-1, N_FEATURES).astype(np.float64)


def learn_weights(examples: DataFrame, options: RankingOptions = RankingOptions()) -> np.ndarray:
    """Weights under which documents marked as good are stronger than the others.

    ``examples`` has the columns good, draw (a hash that picks the rivals) and features. Newton's method on
    the logistic loss of the differences, with a quadratic penalty; every task returns its sums only.
    """
    spark = examples.sparkSession
    panel = [examples.where(F.col("good") == side).orderBy("draw", "features").limit(options.sample) for side in (0, 1)]
    rivals = spark.sparkContext.broadcast([_matrix([r[0] for r in side.select("features").collect()]) for side in panel])
    weights = np.zeros(N_FEATURES)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
        for batch in batches:
            good, draw = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            features = _matrix(batch.column(2))
            for side in (0, 1):
                own, others = features[good == side], rivals.value[1 - side]
                for k in range(options.rivals):
                    picked = mix(draw[good == side] + np.uint64(options.seed + k)) % np.uint64(len(others))
                    difference = (own - others[picked.astype(np.int64)]) * (1 if side else -1)
                    chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
                    slope += difference.T @ (1 - chance)
                    bend += (difference * (chance * (1 - chance))[:, None]).T @ difference
        yield pa.RecordBatch.from_arrays([pa.array([np.vstack([slope, bend]).tobytes()], pa.binary())], ["sums"])

    for _ in range(options.steps):
        total = np.zeros((N_FEATURES + 1, N_FEATURES))
        for row in examples.select("good", "draw", "features").mapInArrow(sums, "sums binary").toLocalIterator():
            total += np.frombuffer(row[0]).reshape(total.shape)
        slope, bend = total[0] - options.penalty * weights, total[1:] + options.penalty * np.eye(N_FEATURES)
        weights = weights + np.linalg.solve(bend, slope)
    rivals.unpersist()
    return weights


def parting_strength(strengths: DataFrame, n_bad: int, n_good: int) -> float:
    """The middle between the median of ``strengths`` (good, strength), both sides weighing the same, and the strength before it.

    Below it would lie the documents that are not good, were the two sides parted without fault. The median
    is found exactly, by counting in ever smaller ranges.
    """
    weight = F.when(F.col("good") == 1, F.lit(n_bad)).otherwise(F.lit(n_good)).cast("bigint")
    value, half, below = F.col("strength"), n_bad * n_good, 0
    low, high = strengths.agg(F.min(value), F.max(value)).first()
    while True:
        place = F.floor((value - low) / ((high - low) / 1024)) if low < high else F.lit(0)
        ranges = strengths.where(value.between(low, high)).groupBy(place.alias("place"))
        for r in ranges.agg(F.sum(weight).alias("weight"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("low").collect():
            if below + r.weight >= half:
                break
            below += r.weight
        low, high = r.low, r.high
        if low == high:
            break
    earlier = strengths.where(value < low).agg(F.max(value)).first()[0]
    return low if earlier is None else (earlier + low) / 2


def learn_ranking(examples: DataFrame, options: RankingOptions = RankingOptions()) -> Ranking:
    """Learn from all ``examples`` (good, draw, features), which should be stored since they are read repeatedly.

    With one side only nothing is learned, and every document scores as that side.
    """
    sizes = {r["good"]: r["count"] for r in examples.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return Ranking(np.zeros(N_FEATURES), -5.0 if 1 in sizes else 5.0 if sizes else -5.0, options.at_threshold)
    weights = learn_weights(examples, options)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_matrix(batch.column(1)) @ weights)], ["good", "strength"])

    strengths = stored(examples.select("good", "features").mapInArrow(measure, "good int, strength double"), "ranking-strengths")
    return Ranking(weights, parting_strength(strengths, sizes[0], sizes[1]), options.at_threshold)


def _features_of(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` without their texts, with the measures as bytes in column ``features``."""
    others = [c for c in docs.columns if c != text_column]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(batch.schema.get_field_index(text_column))).astype(np.float32)
            measures = pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in others), measures], [*others, "features"])

    return docs.mapInArrow(measure, f"{fields}, features binary")


def learn_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    options: RankingOptions = RankingOptions(),
) -> Ranking:
    """Learn from ``labels``, whose rows mark documents as good (1) or not (0).

    Every labelled document is learned from, and reruns learn the same. Repeated labels count once, a
    document labelled both ways stands on both sides, and NULL labels, NULL ids and labels without a
    document are left out.
    """
    marks = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("good"))
    marks = marks.where("_id IS NOT NULL AND good IN (0, 1)").distinct()
    # Measures are smaller than texts, so they are what meets the labels.
    measured = _features_of(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")), "_text")
    examples = measured.join(marks, "_id").select("good", F.xxhash64("_id").alias("draw"), "features")
    return learn_ranking(stored(examples, "ranking-examples"), options)


def score_documents(docs: DataFrame, ranking: Ranking, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every document, from 0 to 1; a higher score means better.

    NULL and empty texts score alike. Repeated rows are each scored; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(ranking.scores(text_features(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [id_column, "score"])

    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")


def in_fold(column: str, fold: int = 0, folds: int = 5) -> Column:
    """Whether an id belongs to one of ``folds`` parts of the data, by the CRC-32 of its decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole documents table, learned from the labels outside one fold in five."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    options = RankingOptions()
    scores = score_documents(docs, learn_from_labels(docs, labels.where(~in_fold("doc_id")), options=options))
    passed = (F.col("score") >= options.at_threshold).cast("int")
    return scores.select("doc_id", in_fold("doc_id").alias("held_out"), "score", passed.alias("predicted"))
