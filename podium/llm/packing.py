"""Pack tokenised documents into as few fixed-length training sequences as possible.

Packing is hierarchical. Each partition first packs its own pieces best-fit, longest first, and
emits the sequences that are nearly full. The underfull ones become items of the next round: they
travel as one unit with their pieces to fewer partitions, which merge them best-fit again. Rounds
go on until what is left has been merged in one task, or no longer shrinks. Tasks are counted so that
each holds a bounded number of items, items are dealt to them evenly, and a round's result is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.storage import stored
from podium.llm.words import byte_class, span_hashes, text_slices, word_spans
from podium.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
ITEMS_PER_TASK = 50_000
NEARLY_FULL = 0.995
CACHED_WORDS = 800_000
SLICE_BYTES = 1 << 19

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


_ENDS_WORD = byte_class(b",.")
_ASCII_WORD = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123)]))


def _word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words between white space, with a comma or full stop that ends one as a span of its own."""
    starts, ends = word_spans(data, offsets)
    before = data[np.maximum(ends - 2, 0)]
    latin = (before >= 0x80) & (before < 0xC0) & (data[np.maximum(ends - 3, 0)] == 0xC3) & (before != 0x97) & (before != 0xB7)
    cut = _ENDS_WORD[data[ends - 1]] & (_ASCII_WORD[before] | latin) & (ends - starts > 1)
    marks = ends[cut]
    return np.sort(np.concatenate([starts, marks - 1])), np.sort(np.concatenate([ends - cut, marks]))


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenised once and then known by its hash.

    Correct for tokenizers that read lower case, drop white space, never join words across it and
    split punctuation from letters. Ids of known words lie one after the other in one array.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._most = cached_words
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known words in order, closed by the largest one, and the words' numbers.
        self._hashes = np.full(1, ~np.uint64(0))
        self._numbers = np.zeros(1, np.int64)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._starts = np.zeros(self._most, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenise new words, given in the order of their hashes, and append their ids."""
        known = len(self._hashes) - 1
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = self._starts[known] + np.cumsum([len(i) for i in found], dtype=np.int64)
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        if len(self._starts) < known + len(words) + 1:
            self._starts = np.concatenate([self._starts, np.zeros(len(words) + 1, np.int64)])
        self._ids[self._starts[known] : ends[-1]] = [i for ids in found for i in ids]
        self._starts[known + 1 : known + 1 + len(words)] = ends
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._numbers = np.insert(self._numbers, at, np.arange(known, known + len(words)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as 32-bit integers; NULL reads as an empty text."""
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            starts, ends = _word_pieces(data, offsets)
            # Special tokens are written in lower case; upper-case lookalikes must stay apart.
            hashes = span_hashes(data, starts, ends, lower=b"<|" not in data.tobytes())
            distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._hashes) > self._most:
                self._forget()
            new = np.flatnonzero(self._hashes[np.searchsorted(self._hashes, distinct)] != distinct)
            if len(new):
                spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
                self._learn(distinct[new], [data[a:b].tobytes().decode() for a, b in spans])
            at = self._numbers[np.searchsorted(self._hashes, distinct)][place]
            lengths = self._starts[at + 1] - self._starts[at]
            before = np.concatenate([[0], np.cumsum(lengths)])
            ids = self._ids[np.arange(before[-1]) + np.repeat(self._starts[at] - before[:-1], lengths)]
            cuts = before[np.searchsorted(starts, offsets)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield ids[a:b]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept with its cache from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = END_OF_DOCUMENT,
    most: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document's ids: piece number, start, length and checksum.

    A document's ids end with ``end_id``; only documents longer than ``most`` are cut. A NULL or
    empty text is the end id alone. ``tokenizer`` is the path of a tokenizer file that every
    worker can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            rows: list[tuple[int, ...]] = []
            for i, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), most)):
                    own = ids[start : start + most]
                    rows.append((i, piece, start, len(own), zlib.crc32(own.tobytes())))
            if rows:
                at, piece, start, length, crc = map(list, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(cut, f"id {kind}, {PIECES}")


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Positions of ``lengths`` grouped into bins of at most ``most``, each put where it leaves least room."""
    bins: list[list[int]] = []
    room: list[int] = []  # free space of the open bins, sorted
    open_bins: dict[int, list[int]] = {}
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(room, lengths[i])
        if at < len(room):
            left = room.pop(at)
            into = open_bins[left].pop()
        else:
            left, into = most, len(bins)
            bins.append([])
        bins[into].append(i)
        left -= lengths[i]
        if left:
            insort(room, left)
            open_bins.setdefault(left, []).append(into)
    return bins


def _merge_bins(items: pa.Table, most: int) -> pa.Table:
    """Put the items of one task together best-fit; each item keeps its pieces in order."""
    totals = items["total"].to_pylist()
    bins = best_fit(totals, most)
    members = items["members"].combine_chunks().take(pa.array([i for b in bins for i in b], pa.int64()))
    pieces_before = [0, *accumulate(members.value_lengths().to_pylist())]
    cuts = np.array([pieces_before[k] for k in accumulate((len(b) for b in bins), initial=0)])
    pieces = members.flatten()
    lengths = pieces.field("length").to_numpy(zero_copy_only=False)
    tokens_before = np.concatenate([[0], np.cumsum(lengths)])
    offsets = tokens_before[:-1] - np.repeat(tokens_before[cuts[:-1]], np.diff(cuts))
    fields = [pa.array(offsets) if f.name == "offset" else pieces.field(f.name) for f in pieces.type]
    placed = pa.StructArray.from_arrays(fields, fields=list(pieces.type))
    return pa.table(
        {
            "total": pa.array([sum(totals[i] for i in b) for b in bins], pa.int64()),
            "members": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), placed),
        }
    )


def _pack_round(items: DataFrame, tasks: int, most: int) -> DataFrame:
    """Deal ``items`` evenly to ``tasks`` and merge them there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            yield from _merge_bins(pa.Table.from_batches(held), most).to_batches(10_000)

    return items.repartition(tasks).mapInArrow(pack, items.schema)


def pack_sequences(pieces: DataFrame, most: int = SEQUENCE_TOKENS, nearly_full: float = NEARLY_FULL) -> DataFrame:
    """Place every piece in a sequence of at most ``most`` tokens.

    ``pieces`` has columns id, piece, start, length (1 to ``most``) and ids_crc32; the result adds
    ``sequence_id`` and ``offset``, gapless from 0 within a sequence. Repeated rows each get a
    place of their own.
    """
    item = F.struct("id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    left = pieces.select(F.col("length").alias("total"), F.array(item).alias("members"))
    count, ready = pieces.count(), []
    while True:
        tasks = max(1, -(-count // ITEMS_PER_TASK))
        packed = stored(_pack_round(left, tasks, most), "packed")
        full = F.col("total") >= int(nearly_full * most)
        left, before = packed.where(~full), count
        count = left.count()
        if tasks == 1 or count > 0.99 * before:
            ready.append(packed)
            break
        ready.append(packed.where(full))
    bins = ready[0]
    for more in ready[1:]:
        bins = bins.unionByName(more)
    numbered = bins.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.inline("members"))


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its place in a sequence."""
    pieces = stored(tokenize_pieces(docs, tokenizer, id_column, text_column, most=most), "pieces")
    return pack_sequences(pieces, most).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed, tokenised with the word tokenizer in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
