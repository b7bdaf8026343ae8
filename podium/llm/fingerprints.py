"""Document fingerprints by locally consistent parsing.

A text is cut into phrases whose borders depend only on a few neighbouring symbols: runs of equal
symbols are joined, deterministic coin tossing shrinks every symbol to a tiny label that differs
from its neighbour's, and phrases start where labels peak. Phrases are named by their content and
parsed again, level by level. Equal passages therefore get equal names inside, wherever they
stand, and the smallest names of a text are a sample by which two texts can be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.llm.words import mix, text_slices

LEVELS = 5
#: Phrases from this level on, some ten bytes long, take part in a fingerprint.
FIRST_LEVEL = 2
SIZE = 48

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TOSSES = 4
#: Texts are parsed in runs that fit a processor's cache.
RUN_BYTES = 1 << 17


def _starts_of(rows: np.ndarray) -> np.ndarray:
    first = np.ones(len(rows), bool)
    first[1:] = rows[1:] != rows[:-1]
    return first


def toss_coins(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6 that differ between neighbours, from symbols that do.

    Each turn replaces a symbol by the place and value of the lowest bit in which it differs from
    the one before it; 64 bits shrink to 7, 4, 3 and then 6 values.
    """
    labels = symbols
    for _ in range(_TOSSES):
        one = labels.dtype.type(1)
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        lowest = differ & (~differ + one)
        place = np.bitwise_count(lowest - one)
        labels = place * np.uint8(2) + ((labels & lowest) != 0)
    return labels


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase from its symbols in order."""
    lengths = np.diff(np.append(starts, len(symbols)))
    total = lengths.astype(np.uint64)
    # Phrases are short, so they are read abreast: all first symbols, then all second ones.
    longest, active, at = int(lengths.max()), np.arange(len(starts)), starts
    for k in range(longest):
        total[active] = mix((total[active] + symbols[at]) * _STEP)
        more = lengths[active] > k + 1
        active, at = active[more], at[more] + 1
    return total


def parse_level(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase names one level up, and the row each belongs to."""
    new_run = _starts_of(rows)
    new_run[1:] |= symbols[1:] != symbols[:-1]
    runs = np.flatnonzero(new_run)
    lengths = np.diff(np.append(runs, len(symbols))).astype(np.uint64)
    symbols = np.where(lengths > 1, mix(symbols[runs] + lengths * _STEP), symbols[runs])
    rows = rows[runs]
    first = _starts_of(rows)
    # A run may take the name of its neighbour only by a hash collision; labels then merely tie.
    labels = toss_coins(symbols, first)
    before, after = np.full(len(labels), 99, np.uint8), np.full(len(labels), 99, np.uint8)
    before[1:], after[:-1] = labels[:-1], labels[1:]
    after[np.flatnonzero(first)[1:] - 1] = 99  # what follows is another text
    starts = np.flatnonzero(first | ((labels > before) & (labels > after)))
    return _named(symbols, starts), rows[starts]


def fingerprints(texts: pa.Array, size: int = SIZE) -> list[str]:
    """For each text, the ``size`` smallest phrase names in hexadecimal, joined by commas."""
    out: list[str] = []
    for _, data, offsets in text_slices(texts, RUN_BYTES):
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        symbols, names, owners = data.astype(np.uint64), [], []
        for level in range(1, LEVELS + 1):
            if not len(symbols):
                break
            symbols, rows = parse_level(symbols, rows)
            if level >= FIRST_LEVEL:
                names.append(mix(symbols) >> np.uint64(32))
                owners.append(rows)
        if not names:
            out += [""] * (len(offsets) - 1)
            continue
        # One key per (row, name), so that a single sort orders the names of every row.
        keys = np.unique(np.concatenate(owners).astype(np.uint64) << np.uint64(32) | np.concatenate(names))
        cuts = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(32))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            out.append(",".join(f"{k & 0xFFFFFFFF:08x}" for k in keys[a : min(b, a + size)].tolist()))
    return out


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts), pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; equal texts have equal ones, NULL and empty texts ``''``."""
    return _fingerprint(text)


def likeness(one: Column, other: Column, size: int = SIZE) -> Column:
    """How alike two fingerprints are, from 0 to 1: the estimated overlap of the texts' phrases."""
    a, b = F.split(one, ","), F.split(other, ",")
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    shared = F.array_intersect(F.array_intersect(smallest, a), b)
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.size(shared) / F.size(smallest))
