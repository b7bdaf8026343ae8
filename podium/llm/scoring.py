"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

Words and word pairs are counted over all training documents. Each count is quantised to a power
of two, and the filter stores an n-gram once per level up to its own, so a count is read back by
probing level after level until one is missing. A token's probability is interpolated from the
count of its pair with the word before it and its own count.

Exact counts of the most frequent words travel with the model. All other words are one class where
they precede a token, as usual for language models; what follows them still counts by itself. The
filter is cut into segments, and each token finds all it asks for in a single one. As many segments
as a memory budget allows are broadcast at a time; each such pass over the texts scores the tokens
whose segment is there, and the passes add up. Scores therefore do not depend on the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.storage import stored
from podium.llm.words import mix, span_hashes, text_slices, word_spans
from podium.sources.tables import read_table

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Stands for any word outside the carried ones where it precedes a token.
RARE = np.uint64(0x14057B7EF767814F)
_PAIR = np.uint64(0xDA942042E4DD58B5)

PROBES = 3
BITS_PER_ENTRY = 10
PAIR_SHARE = 0.5
ADDED = 0.5
#: N-grams are dealt out after so many tokens.
DEALT_TOKENS = 1 << 20


@dataclass(frozen=True)
class ModelSize:
    """What the model may take up: words with exact counts, n-grams in a segment, and bytes broadcast at a time."""

    carried_words: int = 1 << 19
    segment_ngrams: int = 1 << 22
    broadcast_bytes: int = 128 << 20


def is_held_out(row_id: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document is kept out of training, fixed by its id."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def token_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(tokens, row starts) for runs of rows: each text's words in lower case, then its end."""
    for _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets)
        cuts = np.searchsorted(starts, offsets)
        yield np.insert(span_hashes(data, starts, ends, lower=True), cuts[1:], END), cuts + np.arange(len(cuts))


def token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of the first column's texts, in runs of about ``DEALT_TOKENS``."""
    held: list[np.ndarray] = []
    for batch in batches:
        for tokens, _ in token_slices(batch.column(0)):
            held.append(tokens)
            if sum(map(len, held)) >= DEALT_TOKENS:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def count_words(training: DataFrame) -> DataFrame:
    """(gram, times): every word with its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in token_runs(batches):
            grams, times = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times.astype(np.int64))], ["gram", "times"])

    return training.select("text").mapInArrow(count, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """Exact counts of the carried words, and what all words come to."""

    tokens: int
    size: int
    words: np.ndarray
    counts: np.ndarray

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of carried words; -1 for the others."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], -1)

    def pairs(self, tokens: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """A name for each token together with the carried word, or the class of rare ones, before it.

        Every text closes with its end, so that is also what stands before the next one's first word.
        """
        return mix(np.roll(np.where(exact < 0, RARE, tokens), 1) * _PAIR + tokens)

    def times_before(self, exact: np.ndarray) -> np.ndarray:
        """How often what precedes each token occurs."""
        return np.roll(np.where(exact < 0, self.tokens - self.counts.sum(), exact), 1)


def read_vocabulary(words: DataFrame, carried_words: int) -> Vocabulary:
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count("*").alias("size")).first()
    top = words.orderBy(F.desc("times"), "gram").limit(carried_words).toArrow()
    grams = top["gram"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return Vocabulary(total["tokens"], total["size"], grams[order], top["times"].to_numpy().astype(np.int64)[order])


def homes(tokens: np.ndarray, pairs: np.ndarray, exact: np.ndarray, segments: int) -> np.ndarray:
    """The segment that answers for each token: a rare word's own one, else that of its pair."""
    return (np.where(exact < 0, tokens, pairs) % np.uint64(segments)).astype(np.int64)


def summed(grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams with the sums of their counts."""
    if not len(grams):
        return grams, times
    order = np.argsort(grams)
    grams = grams[order]
    firsts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[firsts], np.add.reduceat(times[order], firsts)


def _places(grams: np.ndarray, level: int, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """Where an n-gram's bits stand at one level, in a segment of so many bits."""
    first = mix(grams + np.uint64(level * int(_PAIR) % (1 << 64)))
    second = mix(first) | np.uint64(1)
    for k in range(PROBES):
        yield (first + second * np.uint64(k)) % bits


def segment_bits(grams: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A segment that stores each n-gram at every level up to that of its count, as bytes."""
    levels = np.frexp(times.astype(np.float64))[1]
    size = max(-(-int(levels.sum()) * BITS_PER_ENTRY // 64), 1) * 64
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _places(grams[levels >= level], level, np.uint64(size)):
            bits[at.astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def fill_segments(training: DataFrame, vocabulary: Vocabulary, segments: int) -> DataFrame:
    """(segment, data): the filter over all pairs and rare words of the training texts."""
    shared = training.sparkSession.sparkContext.broadcast(vocabulary)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in token_runs(batches):
            exact = shared.value.exact(tokens)
            pairs = shared.value.pairs(tokens, exact)
            at, rare = homes(tokens, pairs, exact, segments), exact < 0
            grams, numbers = np.concatenate([pairs, tokens[rare]]), np.concatenate([at, at[rare]])
            order = np.argsort(numbers, kind="stable")
            grams, cuts = grams[order], np.searchsorted(numbers[order], np.arange(segments + 1))
            used = np.flatnonzero(np.diff(cuts))
            parts = [np.unique(grams[cuts[k] : cuts[k + 1]], return_counts=True) for k in used]
            columns = [pa.array([g.tobytes() for g, _ in parts], pa.binary()), pa.array([n.astype(np.int32).tobytes() for _, n in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(used), *columns], ["segment", "grams", "times"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(segment: int) -> pa.RecordBatch:
            bits = segment_bits(*summed(np.concatenate(grams), np.concatenate(times)))
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int64()), pa.array([bits.tobytes()], pa.binary())], ["segment", "data"])

        current, grams, times, waiting = -1, [], [], 0
        for batch in batches:
            for segment, some, counts in zip(*batch.columns, strict=True):
                if segment.as_py() != current:
                    if grams:
                        yield closed(current)
                    current, grams, times, waiting = segment.as_py(), [], [], 0
                grams.append(np.frombuffer(some.as_py(), np.uint64))
                times.append(np.frombuffer(counts.as_py(), np.int32).astype(np.int64))
                waiting += len(grams[-1])
                # A merge waits for as many new n-grams as there are old ones, so each is sorted a few times only.
                if waiting > max(DEALT_TOKENS, len(grams[0])):
                    one, total = summed(np.concatenate(grams), np.concatenate(times))
                    grams, times, waiting = [one], [total], 0
        if grams:
            yield closed(current)

    dealt = training.select("text").mapInArrow(deal, "segment bigint, grams binary, times binary")
    return dealt.repartition(segments, "segment").sortWithinPartitions("segment").mapInArrow(fill, "segment bigint, data binary")


@dataclass
class FilterPart:
    """Consecutive segments of the filter, from ``first`` on, in one run of bytes."""

    first: int
    starts: np.ndarray  # in bits
    sizes: np.ndarray  # in bits
    data: np.ndarray

    def holds(self, segments: np.ndarray) -> np.ndarray:
        return (segments >= self.first) & (segments < self.first + len(self.sizes))

    def counts(self, grams: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """The smallest count that each n-gram's highest level without a gap stands for; 0 for unknown ones."""
        found = np.zeros(len(grams))
        starts, sizes = self.starts[segments - self.first], self.sizes[segments - self.first]
        active, level = np.arange(len(grams)), 0
        while len(active):
            level += 1
            held = np.ones(len(active), bool)
            for at in _places(grams[active], level, sizes[active]):
                at = at + starts[active]
                held &= ((self.data[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            active = active[held]
            found[active] = 2.0 ** (level - 1)
        return found


def filter_parts(filled: DataFrame, segments: int, broadcast_bytes: int) -> Iterator[FilterPart]:
    """The stored filter in parts of at most ``broadcast_bytes``, or one segment if that is larger."""
    largest = filled.agg(F.max(F.length("data"))).first()[0] or 1
    step = max(1, broadcast_bytes // largest)
    for first in range(0, segments, step):
        rows = filled.where(F.col("segment").between(first, min(first + step, segments) - 1)).toArrow()
        # A segment that stores nothing reads as eight bytes without a bit set.
        sizes = np.full(min(step, segments - first), 64, np.uint64)
        starts = np.zeros(len(sizes), np.uint64)
        parts, end = [np.zeros(8, np.uint8)], 64
        for segment, data in zip(rows["segment"].to_pylist(), rows["data"], strict=True):
            parts.append(np.frombuffer(data.as_buffer(), np.uint8))
            starts[segment - first], sizes[segment - first] = end, 8 * len(parts[-1])
            end += 8 * len(parts[-1])
        yield FilterPart(first, starts, sizes, np.concatenate(parts))


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: ModelSize = ModelSize()) -> DataFrame:
    """Train on the documents that are not held out, and score all of them.

    Returns held_out, n_tokens (words plus one end), n_known (tokens seen in training),
    train_tokens, ``base_score`` (the add-a-half single-word score) and ``score`` (the pair
    model's log10 probability). A NULL text reads as empty: its end alone is scored. Repeated rows
    are each scored, and each counts in training.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), is_held_out(F.col(id_column)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    words = stored(count_words(training), "word-counts")
    vocabulary = read_vocabulary(words, size.carried_words)
    # Each training token adds at most its pair and itself.
    segments = max(32, -(-2 * vocabulary.tokens // size.segment_ngrams))
    filled = stored(fill_segments(training, vocabulary, segments), "filter-segments")
    shared = spark.sparkContext.broadcast(vocabulary)
    room = vocabulary.tokens + ADDED * (vocabulary.size + 1)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, row_key bigint, n_tokens bigint, logs double, score double, rare array<bigint>"

    def score_with(part: FilterPart) -> DataFrame:
        held = spark.sparkContext.broadcast(part)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first = 0
                for tokens, starts in token_slices(batch.column(0)):
                    exact = shared.value.exact(tokens)
                    rare, pairs = exact < 0, shared.value.pairs(tokens, exact)
                    at = homes(tokens, pairs, exact, segments)
                    here = np.flatnonzero(held.value.holds(at))
                    own, unknown = exact[here].astype(np.float64), rare[here]
                    own[unknown] = held.value.counts(tokens[here[unknown]], at[here[unknown]])
                    after = held.value.counts(pairs[here], at[here]) / np.maximum(shared.value.times_before(exact)[here], 1)
                    found = np.zeros(len(tokens))
                    found[here] = np.log10((1 - PAIR_SHARE) * (own + ADDED) / room + PAIR_SHARE * np.minimum(after, 1.0))
                    logs = np.where(rare, 0.0, np.log10(np.maximum(exact, 0) + ADDED))
                    logs, found = (np.add.reduceat(x, starts[:-1]) for x in (logs, found))
                    cuts = np.concatenate([[0], np.cumsum(rare)])[starts].astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[rare].view(np.int64)))
                    n = len(starts) - 1
                    own_columns = [c.slice(first, n) for c in batch.columns[1:]]
                    first += n
                    yield pa.RecordBatch.from_arrays(
                        [*own_columns, pa.array(np.diff(starts)), pa.array(logs), pa.array(found), lists],
                        ["id", "held_out", "row_key", "n_tokens", "logs", "score", "rare"],
                    )

        scored = rows.select("text", "id", "held_out", F.xxhash64("id", "text").alias("row_key")).mapInArrow(score, schema)
        kept = stored(scored if part.first == 0 else scored.select("row_key", "score"), "scores")
        held.destroy()
        return kept

    numbered, *others = [score_with(part) for part in filter_parts(filled, segments, size.broadcast_bytes)]
    numbered = numbered.withColumn("row", F.monotonically_increasing_id())
    rest = (
        numbered.select("row", F.explode("rare").alias("gram"))
        .join(words, "gram", "left")
        .groupBy("row")
        .agg(F.count("times").alias("more_known"), F.sum(F.log10(F.coalesce("times", F.lit(0)) + ADDED)).alias("more_logs"))
    )
    numbered = numbered.join(rest, "row", "left")
    if others:
        # Repeated rows share a key, and each pass scores all of them alike.
        later = reduce(DataFrame.unionByName, others).groupBy("row_key").agg((F.avg("score") * len(others)).alias("later"))
        numbered = numbered.join(later, "row_key").withColumn("score", F.col("score") + F.col("later"))
    return numbered.select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(room))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole documents table."""
    return score_documents(read_table(spark, folder, "documents"))
