"""Conversation repair against every possible sequence of edits. All turns are made up for the tests."""

import collections
import functools
import hashlib
import itertools
import random
import re

from podium.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, step string, report string"
PRICES = {"K": 0, "R": 2, "D": 3, "I": 2}
WHOLE = re.compile(r"(s?(ua)+)?")


@functools.cache
def possible_edits(n):
    """All sequences that take ``n`` turns, with up to two turns put in at any place."""
    puts = ["", "I", "II"]
    blocks = [p + e for p in puts for e in "KRD"]
    return ["".join(b) + end for b in itertools.product(blocks, repeat=n) for end in puts]


def brute_force(rows):
    """(counts, cost, audit, repaired turns) of one conversation, straight from the definition."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for edits in possible_edits(len(rows)):
        cost, k, out = 0, 0, []
        for e in edits:
            cost += PRICES[e]
            if e == "I":
                out.append(None)
                continue
            if e != "D":
                cost += faults[k] == "truncated"
                if faults[k] in ("blank", "duplicate"):
                    break
                out.append(rows[k][1:] if e == "K" else (None, rows[k][2]))
            k += 1
        else:
            if best and (cost, edits) >= best[:2]:
                continue
            turns = []
            for t in out:
                role, text = t or (None, "")
                after_user = bool(turns) and turns[-1][0][:1] == "u"
                turns.append((("user", "assistant")[after_user] if role is None else role, text))
            if WHOLE.fullmatch("".join(r[:1] or "-" for r, _ in turns)):
                best = (cost, edits, turns)
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    count = collections.Counter(faults)
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal), *best


def made_up_conversations():
    rng = random.Random(5)
    for conv in range(120):
        rows, turn = [], rng.randint(-3, 3)
        for _ in range(rng.randint(1, 4)):
            turn += rng.choice([0, 1, 1, 1, 3])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((rng.choice([turn, turn, turn, None]), role, rng.choice(["Yes.", "No!", "cut of", " \n", "Why?\n", "Café. ", "x"])))
        yield conv, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def results(df):
    """Reports and repaired turns by conversation."""
    rows = collections.defaultdict(list)
    for r in df.collect():
        rows[r.conv_id].append(r)
    for conv, edits in rows.items():
        edits.sort(key=lambda r: r.step)
        assert [r.step for r in edits] == list(range(1, len(edits) + 1))
        assert [r.report is None for r in edits] == [True] * (len(edits) - 1) + [False]
        assert "".join(r.edit for r in edits) == edits[-1].report.audit
        yield conv, edits[-1].report, [(r.role, r.text) for r in edits if r.role is not None]


def test_every_repair_is_the_cheapest(spark):
    chats = dict(made_up_conversations())
    rows = [(c, *r, "clash", "clash") for c, turns in chats.items() for r in turns]
    random.Random(1).shuffle(rows)
    found = {c: (tuple(rep[:5]), rep.cost, rep.audit, turns) for c, rep, turns in results(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)))}
    assert found == {c: brute_force(turns) for c, turns in chats.items()}


def test_a_long_conversation_is_settled_as_it_passes(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", None, None) for t in range(5000) if t % 500 != 7]
    rows += [(2, t, "user", " ", None, None) for t in range(300)]
    found = {c: (rep, turns) for c, rep, turns in results(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)))}
    report, turns = found[1]
    assert (report.gaps, report.illegal, report.cost, report.audit.count("I")) == (10, 10, 20, 10)
    assert len(turns) == 5000 and all(r == ("user", "assistant")[k % 2] for k, (r, _) in enumerate(turns))
    text = "\n".join(f"{r}:{t}" for r, t in turns)
    assert report.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[2][0].audit == "D" * 300 and found[2][1] == []


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None), (None, 0, "user", "Hi.", None, None), (4, 0, None, "Hi.", None, None)]
    found = {c: rep for c, rep, _ in results(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)))}
    assert (found[None].audit, found[None].blank, found[4].audit) == ("DKI", 1, "D")
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
