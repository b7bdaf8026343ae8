"""Licence texts and notices inside documents, by matching statistics against known templates.

The word sequences of all templates form one generalised suffix automaton. Streaming a document's
words through it gives, at every word, the longest run ending there that occurs in some template
(the matching statistics) in one step per word. Long runs are then chained into the template
spans they cover: runs that follow each other in both the document and the template add up, and a
template counts as found where enough of it is covered. A template is one section of a licence, so a
quoted warranty paragraph is found by itself. Short phrases that name a licence are sequences of the
automaton too, found where all their words stand in a row.

The automaton is built from a fixed list of templates and travels with the task; documents are
read one by one, so the work is one pass over the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.llm.license_texts import BORROWED, NAMES, PHRASES, SECTIONS
from podium.llm.words import ALPHANUMERIC, word_hashes
from podium.sources.tables import read_table

MIN_RUN = 4
MIN_COVER = 0.6
MAX_GAP = 12


def words_of(text: str) -> list[int]:
    """The hashed words of one text."""
    return next(word_hashes(pa.array([text]), ALPHANUMERIC)).tolist()


class SuffixAutomaton:
    """All runs of words that occur in any of a list of sequences.

    A state stands for the runs that end at the same places: ``ends`` maps a sequence to such a
    place in it, and ``whole`` lists the sequences that end there and are such a run in full.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.ends: list[dict[int, int]] = [{} for _ in self.step]
        self.whole: list[list[int]] = [[] for _ in self.step]
        for number, words in enumerate(sequences):
            prefix = 0
            for at, word in enumerate(words):
                prefix = state = self.step[prefix][word]
                while state > 0:
                    self.ends[state][number] = at + 1
                    state = self.link[state]
            self.whole[prefix].append(number)

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _exact(self, state: int, word: int) -> int:
        """Where ``word`` leads from ``state``, apart from longer runs that only end there by chance."""
        into = self.step[state][word]
        if self.length[into] == self.length[state] + 1:
            return into
        twin = self._new(self.length[state] + 1, dict(self.step[into]), self.link[into])
        self.link[into] = twin
        while state >= 0 and self.step[state].get(word) == into:
            self.step[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._exact(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def statistics(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends with it."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.step[state].get(word)
            state, length = (0, 0) if following is None else (following, length + 1)
            yield state, length

    def complete(self, state: int, length: int) -> Iterator[int]:
        """The sequences that stand in full at the end of a run of ``length`` words."""
        while state > 0:
            if self.length[state] <= length:
                yield from self.whole[state]
            state = self.link[state]


@dataclass
class Scan:
    """What one text holds: places of whole phrases, and places that quote a template, with the share they cover."""

    n_words: int
    phrases: list[tuple[int, int]] = field(default_factory=list)  # (first word, sequence number)
    quotes: list[tuple[int, int, int, float]] = field(default_factory=list)  # (first word, last word, sequence number, share)


class LicenseScanner:
    """Finds phrases and templates, each given as text with its label.

    Sequences are numbered in the order given; those of the first ``n_phrases`` are phrases.
    """

    def __init__(self, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in [*phrases, *templates]]
        sequences = [words_of(text) for _, text in [*phrases, *templates]]
        self.sizes = [len(s) for s in sequences]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(sequences)
        self.known = np.unique(np.array([w for s in sequences for w in s], np.uint64))
        self.shortest = min(MIN_RUN, *self.sizes)

    def scan(self, words: np.ndarray) -> Scan:
        """Stream the hashed words of a text through the automaton, skipping stretches it cannot know."""
        found = Scan(len(words))
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        inside = np.concatenate([[False], self.known[at] == words, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        runs: list[tuple[int, int, int]] = []  # (end, length, state) of runs that go no further
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < self.shortest:
                continue
            before = (0, 0)
            for i, (state, length) in enumerate(self.automaton.statistics(words[start:end].tolist()), start):
                if length <= before[1] and before[1] >= MIN_RUN:
                    runs.append((i, before[1], before[0]))
                if length >= self.shortest:
                    found.phrases += [
                        (i + 1 - self.sizes[k], k) for k in self.automaton.complete(state, length) if k < self.n_phrases
                    ]
                before = (state, length)
            if before[1] >= MIN_RUN:
                runs.append((end, before[1], before[0]))
        if runs:
            found.quotes = list(self._chain(runs))
        return found

    def _chain(self, runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, float]]:
        """Join runs that follow each other in both text and template; a run that doesn't opens a new chain."""
        chains: dict[int, tuple[int, int, int, int]] = {}  # template: first word, end in text, end in template, covered

        def quote(number: int) -> tuple[int, int, int, float]:
            first, end, _, covered = chains[number]
            return first, end - 1, number, covered / self.sizes[number]

        for end, length, state in runs:
            for number, t_end in self.automaton.ends[state].items():
                if number < self.n_phrases:
                    continue
                if number in chains:
                    first, d_last, t_last, covered = chains[number]
                    fresh = min(length, t_end - t_last, end - d_last)
                    if fresh > 0 and end - length - d_last <= MAX_GAP and t_end - length - t_last <= MAX_GAP:
                        chains[number] = (first, end, t_end, covered + fresh)
                        continue
                    yield quote(number)
                chains[number] = (end - length, end, t_end, length)
        yield from map(quote, chains)


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stated: Mapping[str, str] = PHRASES,
    names: Mapping[str, str] = NAMES,
    sections: Sequence[tuple[str, str]] = SECTIONS,
    borrowed: Sequence[tuple[str, str]] = BORROWED,
    min_cover: float = MIN_COVER,
) -> DataFrame:
    """One row per document: places of the ``stated`` phrases and the labels found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the stated phrases
    alone. ``labels`` adds licences that are named in full, and those with a section of which at least
    ``min_cover`` is quoted; ``borrowed`` sections only count where no other label is found. ``quotes``
    lists these sections' places as ``label:first word:last word``, and ``score`` is the largest share
    quoted, 1 for phrases and names. Words are runs of letters and digits, in lower case. A NULL text
    reads as empty. Repeated rows are each scanned; other columns are ignored.
    """
    phrases = [(label, text) for text, label in [*stated.items(), *names.items()]]
    scanner = docs.sparkSession.sparkContext.broadcast(LicenseScanner(phrases, [*sections, *borrowed]))
    n_stated, first_borrowed = len(stated), len(phrases) + len(sections)
    columns_out = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "quotes"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = scanner.value
        for batch in batches:
            rows = []
            for words in word_hashes(batch.column(1), ALPHANUMERIC):
                found = tool.scan(words)
                places = [p for p, k in found.phrases if k < n_stated]
                base = {tool.labels[k] for _, k in found.phrases if k < n_stated}
                quoted = sorted(q for q in found.quotes if q[3] >= min_cover)
                own = {tool.labels[k] for _, k in found.phrases} | {tool.labels[q[2]] for q in quoted if q[2] < first_borrowed}
                every = own or {tool.labels[q[2]] for q in quoted}
                score = 1.0 if found.phrases else max((q[3] for q in found.quotes), default=0.0)
                rows.append(
                    (
                        len(words),
                        len(places),
                        min(places, default=None),
                        max(places, default=None),
                        ",".join(sorted(base)),
                        ",".join(sorted(every)),
                        min(score, 1.0),
                        ",".join(f"{tool.labels[k]}:{first}:{last}" for first, last, k, _ in quoted if tool.labels[k] in every),
                    )
                )
            if rows:
                kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, *columns_out])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    return docs.select(id_column, text_column).mapInArrow(search, schema + "base_labels string, labels string, score double, quotes string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated or quoted in the whole documents table."""
    return scan_licenses(read_table(spark, folder, "documents"))
