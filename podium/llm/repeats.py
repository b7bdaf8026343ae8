"""Remove passages that stand earlier in the corpus, found by merging Burrows-Wheeler transforms.

Every window of ``length`` bytes is filed under an anchor: the smallest hash of the byte runs
inside it. Equal windows have equal anchors, so the windows of one anchor can be judged without
the rest of the corpus. Neighbouring windows with the same anchor form a stretch of text. Equal
stretches are settled by their order alone, which collapses copies of whole documents. Where an
anchor has different stretches, their texts are indexed: each shard of them gets a
Burrows-Wheeler transform, and the transforms are merged by refining the interleaving of their
rows one symbol at a time. Rows that still share a block after ``length`` refinements start with
equal windows; all but the earliest are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.storage import stored
from podium.llm.words import span_hashes, text_slices
from podium.sources.tables import read_table

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 18
INDEXED_BYTES = 1 << 21
#: An anchor with more different stretches than this among those read together is a common one.
MANY_STRETCHES = 16
#: Where an anchor has more different stretches than this, their windows are told apart by hash.
CROWD = 1 << 15

OPEN, CONTESTED, COPY = range(3)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, anchor hash, row) of each run of windows that share an anchor."""
    none = np.zeros(0, np.int64)
    n = len(data) - length + 1
    if n <= 0:
        return none, none, none.astype(np.uint64), none
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(data, at, at + ANCHOR_BYTES)
    bits = np.uint64(len(data).bit_length())
    # The position in the low bits makes the leftmost of equal anchors the smallest.
    low = (hashes >> bits << bits) | at.astype(np.uint64)
    width, span = length - ANCHOR_BYTES + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(n), "right") - 1
    whole = np.arange(n) + length <= offsets[row + 1]
    opens, closes = whole.copy(), whole.copy()
    same = (anchor[1:] == anchor[:-1]) & (row[1:] == row[:-1]) & whole[1:] & whole[:-1]
    opens[1:] &= ~same
    closes[:-1] &= ~same
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return first, last, hashes[anchor[first]], row[first]


def ranks(ids: pa.Array) -> np.ndarray:
    """The order of ids among each other, NULL first and equal ones alike."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def first_verdicts(anchor: np.ndarray, content: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What stretches read together tell of each other, so that common ones need not meet in one task.

    COPY: an equal one stands at an earlier ``place``. CONTESTED: the anchor has many different
    stretches. Two of those stay OPEN, by which others of that anchor learn that it is contested.
    """
    order = np.lexsort((place, content, anchor))
    anchor, content, place, at = anchor[order], content[order], place[order], np.arange(len(order))
    new_anchor, new_content = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new_content[1:] = new_anchor[1:] | (content[1:] != content[:-1])
    group = np.cumsum(new_anchor) - 1
    different = np.bincount(group, new_content)
    nth = np.cumsum(new_content)
    nth -= nth[np.flatnonzero(new_anchor)][group]
    copy = place != place[np.maximum.accumulate(np.where(new_content, at, 0))]
    verdict = np.empty(len(order), np.int8)
    verdict[order] = np.where(copy, COPY, np.where((different[group] > MANY_STRETCHES) & (nth >= 2), CONTESTED, OPEN))
    return verdict


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, content, id, start, end, verdict) of every stretch in (id, text) rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = ranks(batch.column(0))
            for row, data, offsets in text_slices(batch.column(1)):
                first, last, anchor, owner = stretches(data, offsets, length)
                if len(first):
                    content = span_hashes(data, first, last + length)
                    start = first - offsets[owner]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor.view(np.int64)),
                            pa.array(content.view(np.int64)),
                            batch.column(0).take(pa.array(row + owner)),
                            pa.array(start.astype(np.int32)),
                            pa.array((last + length - offsets[owner]).astype(np.int32)),
                            pa.array(first_verdicts(anchor, content, rank[row + owner] << 32 | start)),
                        ],
                        ["anchor", "content", "id", "start", "end", "verdict"],
                    )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"anchor bigint, content bigint, id {kind}, start int, end int, verdict tinyint")


def settle_copies(found: DataFrame) -> DataFrame:
    """Stretches with a verdict: ``repeat`` where an equal one comes earlier, else still open.

    Open ones are returned only where their anchor has other stretches to compare with. Equal ones
    of a common anchor may both stay open.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the first of the stretches equal to the one read last
        given = False  # whether it was returned, its anchor having others

        def give(rows: pa.Table, repeat: bool) -> list[pa.RecordBatch]:
            rows = rows.drop_columns(["verdict"])
            return rows.append_column("repeat", pa.array(np.full(len(rows), repeat))).to_batches() if len(rows) else []

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            copies = rows["verdict"].to_numpy() == COPY
            yield from give(rows.filter(pa.array(copies)), True)
            rows = rows.filter(pa.array(~copies))
            if not len(rows):
                continue
            rows = rows if held is None else pa.concat_tables([held, rows])
            anchor, content, start = (rows[c].to_numpy() for c in ("anchor", "content", "start"))
            again = np.zeros(len(rows), bool)
            again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            ids = rows["id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
            # A repeated row of the table is the same place in the same document, not a repeat.
            group_first = np.maximum.accumulate(np.where(again, 0, np.arange(len(rows))))
            same_place = again & (ids == ids[group_first]) & (start == start[group_first])
            yield from give(rows.filter(pa.array(again & ~same_place)), True)
            firsts = rows.filter(pa.array(~again))
            anchor = firsts["anchor"].to_numpy()
            group = np.concatenate([[0], np.cumsum(anchor[1:] != anchor[:-1])])
            contested = (np.bincount(group) > 1) | (np.bincount(group, firsts["verdict"].to_numpy() == CONTESTED) > 0)
            contested[0] |= given
            new = contested[group]
            new[0] &= not given
            yield from give(firsts.filter(pa.array(new)), False)
            held, given = firsts[-1:], bool(contested[-1])

    verdict = F.col("verdict")
    task = F.when(verdict == OPEN, F.col("anchor")).when(verdict == CONTESTED, F.col("content")).otherwise(F.xxhash64("id", "start"))
    ordered = found.repartition(task).sortWithinPartitions("anchor", "content", "id", "start")
    return ordered.mapInArrow(settle, found.drop("verdict").schema.add("repeat", "boolean"))


def transform_shard(text: np.ndarray, string_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of strings that each end in a 0, and the symbol before each suffix."""
    n = len(text)
    left = np.repeat(string_ends, np.diff(np.concatenate([[0], string_ends + 1]))) - np.arange(n)
    rank, reach = text.astype(np.int64), 1
    while True:
        further = np.zeros(n, np.int64)
        inside = np.flatnonzero(left >= reach)
        further[inside] = rank[inside + reach] + 1
        key = rank * (max(n, 256) + 2) + further
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        reach *= 2
        if reach > left.max():
            return order, text[order - 1]


def equal_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal windows: (group, place) arrays, a place counting bytes over all ``strings``.

    Shards of the strings are transformed alone and their rows interleaved by refinement: from the
    order by ``h`` symbols, one stable pass over the symbols before the suffixes gives the order by
    ``h + 1``. Rows alone in their block cannot be part of a repeat and drop out.
    """
    lengths = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)  # the joint wraps to 0
    ends = np.cumsum(lengths)
    shard = (ends - 1) // SHARD_BYTES
    places, before, row_of = [], [], np.empty(len(text), np.int64)
    for k in np.unique(shard):
        own = np.flatnonzero(shard == k)
        a, b = ends[own[0]] - lengths[own[0]], ends[own[-1]]
        order, symbols = transform_shard(text[a:b], ends[own] - 1 - a)
        row_of[order + a] = np.arange(a, b)
        places.append(order + a)
        before.append(symbols)
    place_of, symbol = np.concatenate(places), np.concatenate(before)
    previous = row_of[place_of - 1]  # the row of the suffix one symbol longer
    rows, block = np.arange(len(text)), np.zeros(len(text), np.int64)
    for _ in range(length):
        symbols = symbol[rows]
        real = symbols > 0
        rows, block, symbols = rows[real], block[real], symbols[real]
        order = np.argsort(symbols, kind="stable")
        symbols, block = symbols[order], block[order]
        rows = previous[rows[order]]
        opens = np.ones(len(rows) + 1, bool)
        opens[1:-1] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        alone = opens[:-1] & opens[1:]
        block = np.cumsum(opens[:-1])[~alone]
        rows = rows[~alone]
        if not len(rows):
            break
    return block, place_of[rows]


def repeated_windows(open_texts: DataFrame, length: int) -> DataFrame:
    """(id, start, end) of windows that stand earlier in another stretch of the same anchor."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            strings = rows["piece"].to_pylist()
            begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
            start = rows["start"].to_numpy().astype(np.int64)
            block, place = equal_windows(strings, length)
            owner = np.searchsorted(begins, place, "right") - 1
            # Rows come ordered by id and start within an anchor, and equal windows share theirs.
            order = np.lexsort((owner, block))
            later = np.zeros(len(order), bool)
            later[1:] = block[order][1:] == block[order][:-1]
            owner, at = owner[order][later], (place - begins[owner])[order][later]
            # Neighbouring windows of a stretch make one span.
            order = np.lexsort((at, owner))
            owner, at = owner[order], at[order]
            joined = (owner[1:] == owner[:-1]) & (at[1:] == at[:-1] + 1)
            first = np.flatnonzero(np.concatenate([[True], ~joined])) if len(at) else np.zeros(0, int)
            last = np.flatnonzero(np.concatenate([~joined, [True]])) if len(at) else first
            yield pa.RecordBatch.from_arrays(
                [
                    rows["id"].combine_chunks().take(pa.array(owner[first])),
                    pa.array((start[owner[first]] + at[first]).astype(np.int32)),
                    pa.array((start[owner[last]] + at[last] + length).astype(np.int32)),
                ],
                ["id", "start", "end"],
            )

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.column(3).nbytes
            if size >= INDEXED_BYTES:
                rows = pa.Table.from_batches(held)
                cut = int(np.searchsorted(rows["anchor"].to_numpy(), batch.column(0)[-1].as_py()))
                if cut:
                    yield from judge(rows[:cut])
                    held = rows[cut:].to_batches()
                    size = sum(b.num_rows for b in held) * 2 * length
        if held:
            yield from judge(pa.Table.from_batches(held))

    kind = open_texts.schema["id"].dataType.simpleString()
    ordered = open_texts.select("anchor", "id", "start", "piece").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    return ordered.mapInArrow(index, f"id {kind}, start int, end int")


def _packed(docs: DataFrame) -> DataFrame:
    """(id, packed): texts compressed for the way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            texts = [packer.compress((t or "").encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "packed"])

    return docs.mapInArrow(pack, f"id {docs.schema['id'].dataType.simpleString()}, packed binary")


def _cut_pieces(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The texts of open stretches; of crowded ones each window instead, its hash as anchor and no text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rank = ranks(batch.column(0))

            def table(anchor, owner, start, piece, verdict, ids=batch.column(0)) -> pa.RecordBatch:
                columns = [pa.array(anchor, pa.int64()), ids.take(pa.array(owner)), pa.array(start, pa.int32()), piece, pa.array(verdict, pa.int8())]
                return pa.RecordBatch.from_arrays(columns, ["anchor", "id", "start", "piece", "verdict"])

            rows, windows = [], []
            for i, (packed, places) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                text = unpack(packed)
                rows += [(p["anchor"], i, p["start"], text[p["start"] : p["end"]]) for p in places if not p["crowded"]]
                crowded = [np.arange(p["start"], p["end"] - length + 1) for p in places if p["crowded"]]
                if crowded:
                    at = np.unique(np.concatenate(crowded))
                    windows.append((span_hashes(np.frombuffer(text, np.uint8), at, at + length), np.full(len(at), i), at))
            if rows:
                anchor, owner, start, piece = zip(*rows, strict=True)
                yield table(anchor, owner, start, pa.array(piece, pa.binary()), np.full(len(rows), OPEN))
            if windows:
                content, owner, at = (np.concatenate(c) for c in zip(*windows, strict=True))
                verdict = first_verdicts(content, content, rank[owner] << 32 | at)
                yield table(content.view(np.int64), owner, at, pa.nulls(len(at), pa.binary()), verdict)

    places = wanted.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("anchor", "start", "end", "crowded")).alias("places"))
    joined = _packed(docs).join(places, F.col("id").eqNullSafe(F.col("of"))).select("id", "packed", "places")
    kind = docs.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"anchor bigint, id {kind}, start int, piece binary, verdict tinyint")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WINDOW_BYTES, crowd: int = CROWD
) -> DataFrame:
    """One row per document: n_bytes, n_removed, n_spans, kept_sha256 and the ``kept`` bytes.

    A byte is removed when it lies in a run of ``length`` bytes that also starts earlier, in a
    document with a smaller id or before it in the same one. Runs never cross documents and are
    judged on the texts as given. NULL reads as empty. Rows that share an id are one document.
    An anchor with more than ``crowd`` different stretches, such as a footer that stands in many
    contexts, would fill one task; its windows are dealt by their own content instead.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    settled = stored(settle_copies(find_stretches(rows, length)), "stretches")
    contested = settled.where("not repeat")
    # One row for each ``crowd`` stretches at most; as a stored table it has a size that Spark knows.
    crowds = stored(contested.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd), "crowds")
    wanted = contested.join(crowds, "anchor", "left").withColumn("crowded", F.col("n").isNotNull())
    pieces = stored(_cut_pieces(rows, wanted, length), "pieces")
    texts, windows = pieces.where("piece is not null"), pieces.where("piece is null")
    more = stored(repeated_windows(texts.dropDuplicates(["anchor", "id", "start"]), length), "repeats")
    alone = windows.select("anchor", F.col("anchor").alias("content"), "id", "start", (F.col("start") + length).alias("end"), "verdict")
    spans = settled.where("repeat").select("id", "start", "end").unionByName(more)
    spans = spans.unionByName(settle_copies(alone).where("repeat").select("id", "start", "end"))
    by_id = spans.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed, places in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                text, kept, done, removed, runs = unpack(packed), [], 0, 0, 0
                for start, end in sorted((p["start"], p["end"]) for p in places.as_py() or ()):
                    if start > done or not runs:
                        kept.append(text[done:start])
                        runs += 1
                        done = start
                    removed += max(0, end - done)
                    done = max(done, end)
                left = b"".join([*kept, text[done:]])
                out.append((len(text), removed, runs, hashlib.sha256(left).hexdigest(), left))
            if out:
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    joined = _packed(rows).join(by_id, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "packed", "spans")
    return joined.mapInArrow(
        cut, f"`{id_column}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of the documents table once repeated passages are gone."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
