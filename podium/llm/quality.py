"""Quality rules for documents, led by how much of a text repeats itself.

A text is measured by rolling hashes of its word windows at several lengths: the share of its
word characters that stand inside windows, or inside whole lines, found more than once in the
same text. Looping and template text has a high share at every length; running prose has next
to none at the longer ones.

Each text is judged by itself, so the work is one pass over the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.llm.words import byte_class, span_hashes, text_slices, window_hashes, word_spans
from podium.sources.tables import read_table

_SYMBOLS = byte_class(b"#*$%&|<>")
_LINE = ~byte_class(b"\n")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits beyond which a document is rejected.

    ``window_shares`` maps a window length in words to the largest accepted share of word
    characters inside repeated windows of that length. Running prose hardly ever repeats a long window,
    so long ones have limits well below ``max_repeat_percent``: of labelled good texts one in a thousand exceeds them.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    window_shares: tuple[tuple[int, float], ...] = ((3, 0.6), (8, 0.17), (12, 0.08))
    max_line_share: float = 0.3
    max_symbols_per_word: float = 0.3


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(values, twice) if len(twice) else np.zeros(len(values), bool)


def covered_by_repeats(words: np.ndarray, length: int) -> np.ndarray:
    """Which words stand in a window of ``length`` words that occurs at least twice in the text."""
    found = repeated(window_hashes(words, length))
    if not found.any():
        return np.zeros(len(words), bool)
    steps = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(found)
    steps[at] += 1
    steps[at + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _line_repeats(hashes: np.ndarray) -> np.ndarray:
    """Which lines equal an earlier one."""
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    return again


def measure(texts: pa.Array, rules: QualityRules) -> Iterator[dict[str, float]]:
    """The counts and repetition shares of each text, with the verdicts drawn from them."""
    for _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        chars_before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        symbols_before = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
        chars = chars_before[ends] - chars_before[starts]
        line_starts, line_ends = word_spans(data, offsets, _LINE)
        lines = span_hashes(data, line_starts, line_ends)
        first_word, end_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        filled = end_word > first_word
        chars_to = np.concatenate([[0], np.cumsum(chars)])
        line_chars = chars_to[end_word] - chars_to[first_word]
        word_cut, line_cut = np.searchsorted(starts, offsets), np.searchsorted(line_starts, offsets)
        for i in range(len(offsets) - 1):
            w, c = words[word_cut[i] : word_cut[i + 1]], chars[word_cut[i] : word_cut[i + 1]]
            own = slice(line_cut[i], line_cut[i + 1])
            again = _line_repeats(lines[own][filled[own]])
            total = int(c.sum())
            covered = covered_by_repeats(w, rules.repeat_window)
            out = {
                "n_words": len(w),
                "word_chars": total,
                "n_symbols": int(symbols_before[offsets[i + 1]] - symbols_before[offsets[i]]),
                "n_dup_lines": int(again.sum()),
                "n_repeat_words": int(covered.sum()),
            }
            failed = len(w) < rules.min_words or 100 * out["n_repeat_words"] > rules.max_repeat_percent * len(w)
            shares = [int(c[covered_by_repeats(w, k)].sum()) / max(total, 1) for k, _ in rules.window_shares]
            line_share = int(line_chars[own][filled[own]][again].sum()) / max(total, 1)
            fine = (
                line_share <= rules.max_line_share
                and out["n_symbols"] <= rules.max_symbols_per_word * len(w)
                and all(s <= most for s, (_, most) in zip(shares, rules.window_shares, strict=True))
            )
            yield out | {
                "base_failed": failed,
                "kept": not failed and fine,
                "repeat_share": max(shares, default=0.0),
                "line_repeat_share": line_share,
            }


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document with its counts, repetition shares and verdict.

    ``base_failed``: fewer words than ``min_words``, or too many words in repeated windows.
    ``kept``: neither that, nor a repetition share above the limits, nor mostly symbols. A NULL or empty text has no
    words and fails. Repeated rows are each judged; other columns are ignored.
    """
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {counts}, base_failed boolean, kept boolean, repeat_share double, line_repeat_share double"
    names = [*COUNTS, "base_failed", "kept", "repeat_share", "line_repeat_share"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(measure(batch.column(1), rules))
            if rows:
                columns = [pa.array([r[n] for r in rows]) for n in names]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, *names])

    return docs.select(id_column, text_column).mapInArrow(judge, schema)


def keep_good(docs: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows whose text passes ``rules``, all columns unchanged."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            yield batch.filter(pa.array([r["kept"] for r in measure(texts, rules)], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for the whole documents table."""
    return quality_report(read_table(spark, folder, "documents"))
