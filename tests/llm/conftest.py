"""A small table of made-up documents with odd rows, shared by the corpus tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, set_id string, size string, id string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(words))


def _made_up_texts() -> list[str | None]:
    base, passage = _prose(1, 120), _prose(2, 70)
    edited = base.split()
    edited[50] = "changed"
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "One two three", "one two three", base, base, base.upper()]
    texts += [" ".join(edited), base + " tail", _prose(3, 100) + " " + passage, passage + "\n" + _prose(4, 90)]
    texts += ["loop " * 400, "ab" * 300, _prose(5, 20_000), "é漢字 " * 60, "line of text here\n" * 9 + _prose(6, 60)]
    return texts + [_prose(k, 40) for k in range(10, 30)]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: NULL, empty, repeated, very long, edited copies; extra columns reuse inner names."""
    rows = [
        (i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "x", "y", "z")
        for i, t in enumerate(_made_up_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
