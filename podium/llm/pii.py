"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are matched in the text as written. For disguised ones a transducer rewrites
the text (invisible characters dropped, homoglyphs to ASCII, spelled digits to digits, "at" and
"dot" written out or in brackets to ``@`` and ``.``, in English, French, German and Spanish) while
keeping, for each character of the result, the span of source characters it came from. The same
identifier patterns run over the rewritten text and every hit is mapped back to source characters.
A disguised hit is added where it does not touch a plain one, or is the word that a plain one is
only a part of. A written "at" before an ordinary domain, as in ``look at example.com``, is read as ``@``
only where the words around it speak for an address.

Each text is read by itself, so the work is one pass over the table without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """An identifier at characters ``start`` to ``end`` (exclusive)."""

    start: int
    rank: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


ROWS_AT_ONCE = 500

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_SPACE = re.compile(r"\s")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long words cost no rescans."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def passes_luhn(digits: str) -> bool:
    """The check sum that card numbers carry."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def find_ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield m.span()


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def find_phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield m.span()


FINDERS: tuple[Callable[[str], Iterator[tuple[int, int]]], ...] = (find_emails, find_ips, find_cards, find_phones)


def plain_spans(text: str) -> list[Span]:
    """Identifiers of every kind as written, by start, then kind."""
    return sorted(Span(a, rank, b) for rank, find in enumerate(FINDERS) for a, b in find(text))


class Lookalikes(dict):
    """Characters that print like an ASCII one, for ``str.translate``.

    Styled, wide and spacing variants come from Unicode's compatibility forms; letters of other scripts are listed.
    """

    def __missing__(self, code: int) -> int:
        form = unicodedata.normalize("NFKC", chr(code))
        self[code] = ord(form) if len(form) == 1 and form.isascii() else code
        return self[code]


HOMOGLYPHS = Lookalikes(
    str.maketrans(
        {
            **dict(zip("АВЕКМНОРСТХаеорсухіѕј", "ABEKMHOPCTXaeopcyxisj", strict=True)),
            **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEZHIKMNOPTYXo", strict=True)),
            "。": ".",
            "‑": "-",
            "–": "-",
        }
    )
)
# Soft hyphen, zero-width spaces and joiners, word joiner, byte order mark.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")

# Digit words from zero to nine, read as digits inside a run of at least three digits or digit words.
DIGIT_WORDS = {"oh": "0"} | {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}

_DIGIT = r"(?:[0-9]++|" + "|".join(DIGIT_WORDS) + ")"
_AT_SIGN = "arobase|arroba|klammeraffe|ät"
_POINT = "punkt|point|punto"
_BRACKETED_AT = rf"\s*[\[({{<]\s*(?:at|@|{_AT_SIGN})\s*[\])}}>]\s*"
_BRACKETED_DOT = rf"\s*[\[({{<]\s*(?:dot|\.|{_POINT})\s*[\])}}>]\s*"
# Ends of host names. The second list holds those that are also words which may follow "at some point".
_ENDING = "com|org|net|info|edu|gov|eu|io|de|ch|fr|mx|ar|cl|uk"
_WORDLIKE_ENDING = "at|be|co|es|it|us"
_HOST_START = r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+"
_DISGUISES = re.compile(
    rf"(?P<at>{_BRACKETED_AT}"
    rf"|(?<=[a-z0-9])\s+at\s+(?={_HOST_START}(?:{_BRACKETED_DOT}|\s+dot\s|\s+(?:{_POINT})\s+(?:{_ENDING})\b))"
    rf"|(?<=[a-z0-9])\s+(?:{_AT_SIGN})\s+(?=[a-z0-9-]++(?:\.[a-z0-9]|{_BRACKETED_DOT}|\s+(?:dot|{_POINT})\s)))"
    r"|(?P<perhaps_at>(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]++\.[a-z0-9]))"
    rf"|(?P<dot>{_BRACKETED_DOT}|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])"
    rf"|(?<=[a-z0-9])\s+(?:{_POINT})\s+(?=[0-9]|(?:{_ENDING}|{_WORDLIKE_ENDING})\b"
    rf"|[a-z0-9_-]++(?:{_BRACKETED_AT}|\s+(?:at|{_AT_SIGN}|{_POINT})\s|@)))"
    rf"|(?P<plus>\b(?:plus|más)\s+(?={_DIGIT}\b))"
    rf"|(?P<digits>\b{_DIGIT}(?:[ -]{_DIGIT}){{2,}}\b)",
    re.IGNORECASE,
)
_BRACKETED = re.compile(rf"[\[({{<]\s*(?:at|@|dot|\.|{_AT_SIGN}|{_POINT})\s*[\])}}>]")
_WRITTEN_SIGN = re.compile(rf"\s(?:dot|{_AT_SIGN})\s|\sat\s+[a-z0-9-]++(?:\.[a-z0-9]|\s+(?:{_POINT})\s)|[0-9]\s+(?:{_POINT})\s+[0-9]")
_THREE_DIGITS = re.compile(rf"\b(?:{'|'.join(DIGIT_WORDS)})[ -]{_DIGIT}[ -]{_DIGIT}\b")
_WORD_OR_OTHER = re.compile("|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + r"|.", re.IGNORECASE | re.DOTALL)


MAIL_HOSTS = frozenset(
    "gmail.com googlemail.com outlook.com hotmail.com live.com msn.com yahoo.com ymail.com icloud.com me.com mac.com "
    "aol.com gmx.com gmx.de gmx.net web.de mail.com mail.ru yandex.ru yandex.com proton.me protonmail.com zoho.com "
    "fastmail.com hotmail.co.uk yahoo.co.uk hotmail.fr yahoo.fr orange.fr qq.com 163.com 126.com".split()
)
# Words that stand before "at" and a site's name in ordinary sentences.
_ORDINARY = frozenset(
    "a about account accounts address addresses and anyone are available details email e-mail emails find form found "
    "free her here him hosted in inbox information is it list live located log login look looking mail mailbox me newsletter "
    "now on online or order out over page register registered server service services sign signup site someone team that "
    "them there this today up us user users was website you".split()
)
_NUMBER = re.compile(r"v?[0-9][0-9.%-]*(?:am|pm|st|nd|rd|th|s)?")
_MARK = re.compile(r"[0-9._]")
_ADDRESS_FOLLOWS = re.compile(r"(?:\b(?:e-?mail|mail|contact)(?:\s+to)?:?|[a-z0-9]\s+dot)\s+$", re.IGNORECASE)
_HOST = re.compile(
    r"(?:[a-z0-9-]+\.)+(?-i:[a-z]{2,}|[A-Z]{2,})(?![\w-]|\.\w|/|:[0-9])",
    re.IGNORECASE,
)


def joins_address(text: str, start: int, end: int) -> bool:
    """Whether the written "at" from ``start`` to ``end`` stands between an address's name and its domain.

    The name must have a dot, digit or underscore, follow "mail" or "contact", or be at a known mail host.
    """
    host = _HOST.match(text, end)
    if not host:
        return False
    first = start
    while first and text[first - 1] in _LOCAL_PART:
        first -= 1
    name = text[first:start].lower()
    if name in _ORDINARY or _NUMBER.fullmatch(name):
        return False
    return bool(host[0].lower() in MAIL_HOSTS or _MARK.search(name) or _ADDRESS_FOLLOWS.search(text[max(first - 20, 0) : first]))


def may_be_disguised(text: str) -> bool:
    """A quick look for any sign that :func:`deobfuscate` would change ``text``."""
    lower = text.lower()
    return bool(
        _WRITTEN_SIGN.search(lower)
        or _BRACKETED.search(lower)
        or _THREE_DIGITS.search(lower)
        or (not text.isascii() and (text.translate(HOMOGLYPHS) != text or _INVISIBLE.search(text)))
    )


class Rewritten(NamedTuple):
    """Normalised text; character ``i`` came from source characters ``starts[i]`` to ``ends[i]``."""

    text: str
    starts: list[int]
    ends: list[int]


def deobfuscate(text: str) -> Rewritten:
    """Undo disguises, keeping where each character came from."""
    places = range(len(text))
    if _INVISIBLE.search(text):
        places = [i for i in places if not _INVISIBLE.match(text, i)]
    plain = "".join([text[i] for i in places]).translate(HOMOGLYPHS) if len(places) < len(text) else text.translate(HOMOGLYPHS)
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(piece: str, start: int, end: int) -> None:
        out.append(piece)
        if len(piece) == end - start:
            starts.extend(places[start:end])
            ends.extend([i + 1 for i in places[start:end]])
        else:
            starts.extend([places[start]] * len(piece))
            ends.extend([places[end - 1] + 1] * len(piece))

    done = 0
    for m in _DISGUISES.finditer(plain):
        if m.lastgroup == "perhaps_at" and not joins_address(plain, *m.span()):
            continue
        put(plain[done : m.start()], done, m.start())
        if m.lastgroup == "digits":
            for part in _WORD_OR_OTHER.finditer(m[0]):
                put(DIGIT_WORDS.get(part[0].lower(), part[0]), m.start() + part.start(), m.start() + part.end())
        else:
            put({"at": "@", "perhaps_at": "@", "dot": ".", "plus": "+"}[m.lastgroup], *m.span())
        done = m.end()
    put(plain[done:], done, len(plain))
    return Rewritten("".join(out), starts, ends)


def hidden_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, apart from those in ``plain``.

    One that touches plain ones counts if it is a single word around them, as where an invisible
    character or a foreign letter hides the start of an address.
    """
    if not may_be_disguised(text):
        return []
    clear = deobfuscate(text)
    taken = sorted((s.start, s.end) for s in plain)
    added = []
    for rank, find in enumerate(FINDERS):
        for a, b in find(clear.text):
            span = Span(clear.starts[a], rank, clear.ends[b - 1])
            written = text[span.start : span.end]
            touched = [(s, e) for s, e in taken if span.end > s and span.start < e]
            around = all(span.start <= s and e <= span.end and e - s < len(written) for s, e in touched)
            if written != clear.text[a:b] and (not touched or (around and not _SPACE.search(written))):
                added.append(span)
                taken.append((span.start, span.end))
    return added


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each identifier replaced by its kind, as in ``[EMAIL]``; spans that touch merge."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            out += [text[done : s.start], f"[{KINDS[s.rank].upper()}]"]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


_FOUND = ", ".join([*(f"n_{k} bigint" for k in KINDS), "base_sha256 string", "spans string"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: plain identifiers per kind, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in characters, by start, then kind. A NULL text reads as empty.
    Repeated rows are each searched; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                plain = plain_spans(text)
                every = sorted(plain + hidden_spans(text, plain))
                digest = hashlib.sha256(",".join(map(str, plain)).encode()).hexdigest()
                counts = [sum(s.rank == k for s in plain) for k in range(len(KINDS))]
                rows.append((*counts, digest, ",".join(map(str, every))))
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select(id_column, text_column).mapInArrow(search, f"`{id_column}` {kind}, {_FOUND}")


def redact_documents(docs: DataFrame, text_column: str = "text", length_column: str | None = None) -> DataFrame:
    """All rows and columns, with identifiers in the text replaced by their kind; NULL stays NULL.

    ``length_column``, where given, is set to the new number of characters.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time, so that a worker never holds a whole batch as Python strings.
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            at = batch.schema.get_field_index(text_column)
            texts = batch.column(at).to_pylist()
            for i, text in enumerate(texts):
                if text:
                    plain = plain_spans(text)
                    if spans := plain + hidden_spans(text, plain):
                        texts[i] = redact(text, spans)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(clean, docs.schema)
    if length_column is None:
        return out
    return out.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return find_personal_data(read_table(spark, folder, "documents"))
