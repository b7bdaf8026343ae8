"""Words of whole texts as 64-bit hashes, found with numpy over Arrow string buffers.

Words are read from the UTF-8 bytes of many texts at once, so a task spends a few
nanoseconds per byte and no Python object is made per word. Two different words share a
hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table over byte values that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Words are what stands between ASCII white space.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
#: Words of letters and digits: ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of about ``slice_bytes``.

    A text longer than that makes a run of its own; NULL reads as an empty text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words in ``data``; no word crosses from one row into the next."""
    inside = members[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``lower`` reads A-Z as a-z."""
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, members: np.ndarray = NOT_SPACE, lower: bool = True) -> Iterator[np.ndarray]:
    """For each text in order, the hashes of its words in order."""
    for _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets, members)
        hashes = span_hashes(data, starts, ends, lower)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield hashes[a:b]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each window of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for j in range(length):
        total = (total + words[j : j + n]) * _BASE
    return mix(total)


def shingles(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text, sorted; a shorter text is one shingle, one without words has none."""
    if len(words) == 0:
        return words
    return np.unique(window_hashes(words, min(length, len(words))))
