"""Corpus operators against brute force, round trips and held-out scores, on made-up odd rows."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podium.llm import chat, fingerprints, license_texts, licenses, mixing, packing, pii, quality, repeats, scoring
from podium.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_quality_counts(documents, empty):
    texts = texts_of(documents)
    for r in quality.quality_report(documents).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    kept = quality.keep_good(documents)
    assert kept.schema == documents.schema and 20 <= kept.count() < documents.count()
    assert quality.keep_good(empty).count() == quality.quality_report(empty).count() == 0


def test_long_windows_reject_what_the_short_ones_pass(spark):
    # Made-up words; the second text says the same 15 of them twice.
    words = [f"word{k}" for k in range(200)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:100] + words[20:35] + words[100:])), (3, " ".join(words[:100] + words[20:26] + words[100:]))]
    found = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert [found[k].base_failed for k in (1, 2, 3)] == [False] * 3
    assert [found[k].kept for k in (1, 2, 3)] == [True, False, True]


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def without_seen_windows(texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return want


def left_of(rows):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows.collect()}


def test_repeats_match_a_scan_of_all_windows(documents, empty):
    assert left_of(repeats.remove_repeats(documents)) == without_seen_windows(texts_of(documents))
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("crowd", [repeats.CROWD, 20, 0])
def test_a_footer_in_many_contexts(spark, crowd):
    # Made-up texts: one footer between random letters, some of them whole copies, dealt over several tasks.
    draw = random.Random(7)
    noise = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    footer = "This notice stands below every page of the site, whatever the page itself may say about anything at all. Thanks."
    texts = {i: noise(draw.randrange(90)) + footer[draw.randrange(9) :] + noise(draw.randrange(90)) for i in range(400)}
    texts |= {i: texts[i % 7] for i in range(400, 500)} | {500: "", 501: footer * 3, 502: "x" * 5_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert left_of(repeats.remove_repeats(docs, crowd=crowd)) == without_seen_windows(texts)


def test_merged_transforms_find_equal_windows_across_shards(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 300)
    draw = random.Random(3)
    strings = [bytes(draw.choices(b"ab", k=draw.randrange(12, 60))) for _ in range(80)]
    block, place = repeats.equal_windows(strings, 12)
    places, want, begin = collections.defaultdict(set), collections.defaultdict(set), 0
    for b, p in zip(block.tolist(), place.tolist(), strict=True):
        places[b].add(p)
    for s in strings:
        for k in range(len(s) - 11):
            want[s[k : k + 12]].add(begin + k)
        begin += len(s) + 1
    assert sorted(map(sorted, places.values())) == sorted(sorted(w) for w in want.values() if len(w) > 1)


def test_personal_data_plain_and_disguised(spark, empty):
    # Made-up identifiers, none of them real.
    cases = {
        "write a.b@ex-ample.org, or c@d.e": ["a.b@ex-ample.org", "c@d.e"],
        "at 10.0.0.255 not 10.0.0.256": ["10.0.0.255"],
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112": ["4111 1111 1111 1111"],
        "call +44 (20) 7946-0958 now": ["+44 (20) 7946-0958"],
        "jo dot smith at example dot com": ["jo dot smith at example dot com"],
        "j [at] mail (dot) org": ["j [at] mail (dot) org"],
        "j@mаil.org": ["j@mаil.org"],
        "plus four four two zero seven nine four six zero nine five eight": [
            "plus four four two zero seven nine four six zero nine five eight"
        ],
        "we met at noon, one or two of us": [],
        "ask jane.doe at gmail.com.": ["jane.doe at gmail.com"],
        "or janedoe at gmail.com": ["janedoe at gmail.com"],
        "jane at mail.example dot com": ["jane at mail.example dot com"],
        "jo dot smith at example.com": ["jo dot smith at example.com"],
        "contact sales at example.com, or j_doe at example.org": ["sales at example.com", "j_doe at example.org"],
        "look at example.com, sign up at gmail.com or contact us at example.com": [],
        "open 9am at example.com, v1.2 at example.org, jane.doe at example.com/about": [],
        "a" * 50_000 + "1" * 50_000: [],
    }
    for text, want in cases.items():
        plain = pii.plain_spans(text)
        assert [text[s.start : s.end] for s in plain + pii.hidden_spans(text, plain)] == want
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)] + [(99, None)], "doc_id int, text string")
    clean = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert clean[0] == "write [EMAIL], or [EMAIL]" and clean[8] == list(cases)[8] and clean[99] is None
    assert {r.doc_id: r.n_email for r in pii.find_personal_data(docs).collect()}[0] == 2
    assert pii.find_personal_data(empty).count() == pii.redact_documents(empty).count() == 0


def test_personal_data_in_four_languages_and_scripts():
    # Made-up identifiers, none of them real; clean sentences follow each form.
    cases = {
        "schreib an muster at beispiel punkt de bitte": ["muster at beispiel punkt de"],
        "muster (ät) beispiel (punkt) at": ["muster (ät) beispiel (punkt) at"],
        "Der Punkt am Ende, at some point in time, at this point at night": [],
        "à jean point dupont arobase exemple point fr, merci": ["jean point dupont arobase exemple point fr"],
        "du point de vue de Jean, un point com un": [],
        "a juan arroba ejemplo punto es": ["juan arroba ejemplo punto es"],
        "juan arroba ejemplo.es": ["juan arroba ejemplo.es"],
        "el punto es que una arroba pesa once kilos": [],
        "plus vier neun drei null eins zwei drei vier fünf sechs": ["plus vier neun drei null eins zwei drei vier fünf sechs"],
        "más tres cuatro nueve uno uno dos tres cuatro cinco seis": ["más tres cuatro nueve uno uno dos tres cuatro cinco seis"],
        "plus trois trois un deux trois quatre cinq six sept huit": ["plus trois trois un deux trois quatre cinq six sept huit"],
        "eins zwei drei, un deux trois, uno dos tres": [],
        "10 punkt 0 punkt 0 punkt 7": ["10 punkt 0 punkt 0 punkt 7"],
        "𝐣𝐚𝐧𝐞@𝐦𝐚𝐢𝐥.𝐨𝐫𝐠 schreibt": ["𝐣𝐚𝐧𝐞@𝐦𝐚𝐢𝐥.𝐨𝐫𝐠"],
        "an +49\u00a030\u00a012345678": ["+49\u00a030\u00a012345678"],
        "so j\u200bane@mail.org": ["ane@mail.org", "j\u200bane@mail.org"],
        "j@mail.org dot net": ["j@mail.org"],
        "na\u00adtür\u200blich – ½ m² …": [],
    }
    for text, want in cases.items():
        plain = pii.plain_spans(text)
        spans = plain + pii.hidden_spans(text, plain)
        assert [text[s.start : s.end] for s in spans] == want
    assert pii.redact("so j\u200bane@mail.org!", [pii.Span(5, 0, 17), pii.Span(3, 0, 17)]) == "so [EMAIL]!"


# The plain identifiers as patterns say them, each kind read from left to right.
PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def test_plain_identifiers_match_their_patterns():
    rng = random.Random(5)

    def passes(rank, found):
        digits = re.sub("[^0-9]", "", found)
        doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
        return (
            True,
            rank == 1 and all(int(p) <= 255 for p in found.split(".")),
            14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0,
            10 <= len(digits) <= 15,
        )[rank]

    found = 0
    for alphabet in ("ab@.-", "019.", "0123456789 -", "+123 ().-", "a1@.+ -(", "é٣1.@a"):
        for _ in range(1500):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            want = sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if passes(k, m[0]))
            assert pii.plain_spans(text) == want
            found += len(want)
    assert found > 1000


def test_licenses(spark, empty):
    notice = next(text for label, text in license_texts.SECTIONS if label == "isc")
    rows = [
        (0, "x Under the MIT License; under the mit license."),
        (1, "Apache License, Version 2.0 and CC BY-NC"),
        (2, notice.replace("any purpose", "any good purpose")),
        (3, None),
        (4, "the license under mit"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (2, 1, 5, "mit")
    assert (found[1].base_labels, found[1].score) == ("apache-2,cc-by-nc", 1.0)
    assert (found[2].base_labels, found[2].labels) == ("", "isc") and 0.6 < found[2].score <= 1
    assert (found[3].n_words, found[3].first_word, found[4].labels) == (0, None, "")
    assert licenses.scan_licenses(empty).count() == 0


def test_quoted_sections_and_names(spark):
    warranty = license_texts.BORROWED[0][1]
    endorse = next(text for _, text in license_texts.SECTIONS if text.startswith("Neither the name"))
    free = next(text for label, text in license_texts.SECTIONS if label == "unlicense")
    whole = " ".join(text for label, text in license_texts.SECTIONS if label == "bsd")
    cases = [
        ("# " + warranty.replace("\n", "\n# "), "mit"),
        (free + warranty, "unlicense"),  # which borrows the paragraph
        ("see " + endorse.replace("the copyright holder", "Example Ltd"), "bsd"),
        (whole, "bsd"),
        ("the GNU General Public License, version 3 applies", "gpl-3"),
        ("the GNU General Public License is long; the software is provided as is", ""),
        ("any person obtaining a copy of this software may use it for any purpose", ""),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[i].labels for i in range(len(cases))] == [want for _, want in cases]
    assert found[0].quotes == f"mit:0:{found[0].n_words - 1}" and found[2].quotes == f"bsd:1:{found[2].n_words - 1}"
    assert found[3].quotes.count("bsd") == 5


def test_stated_phrases_match_a_scan_of_all_places(spark):
    rng = random.Random(3)
    pool = "under the mit license Apache LICENSE version 2 2.0 cc by-nc BY nc é x".split()
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randint(0, 400))) for _ in range(300)]
    texts += ["Under the MIT license. " * 3 + "cc-by-nc", ""]
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    hits = 0
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate(lower))
        places = [
            (i, label)
            for phrase, label in license_texts.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        at = [i for i, _ in places]
        want = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({k for _, k in places})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        hits += len(at)
    assert hits > 20


def test_scores_and_held_out_gain(documents, empty):
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts_of(documents).items()}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = collections.Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total, room = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    rows = scoring.score_documents(documents).collect()
    for r in rows:
        ws = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(ws), total)
        assert r.n_known == sum(counts[w] > 0 for w in ws)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - room for w in ws))
        assert r.score < 0
    assert len(rows) == len(tokens) and scoring.score_documents(empty).count() == 0


def test_pair_scores_do_not_depend_on_passes(documents):
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts_of(documents).items()}
    training = [ws for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    words = collections.Counter(w for ws in training for w in ws)
    few = scoring.ModelSize(carried_words=200, segment_ngrams=500, broadcast_bytes=8_000)
    carried = {r.gram for r in scoring.count_words(documents.where(~scoring.is_held_out(F.col("doc_id")))).orderBy(F.desc("times"), "gram").limit(200).collect()}
    every = sorted({w for ws in tokens.values() for w in ws if w is not None})
    names = {w: int(h[0].astype("int64")) for w, h in zip(every, word_hashes(pa.array(every)), strict=True)} | {None: int(scoring.END)}

    def before(ws):
        return [w if names[w] in carried else "rare word" for w in [None, *ws[:-1]]]

    pairs = collections.Counter(p for ws in training for p in zip(before(ws), ws, strict=True))
    contexts = collections.Counter(w for ws in training for w in before(ws))

    def level(n):
        return 1 << n.bit_length() >> 1

    room = sum(words.values()) + 0.5 * (len(words) + 1)
    one_pass = {r.doc_id: r.score for r in scoring.score_documents(documents, size=scoring.ModelSize(200, 500)).collect()}
    off = 0.0
    for r in scoring.score_documents(documents, size=few).collect():
        ws = tokens[r.doc_id]
        own = [words[w] if names[w] in carried else level(words[w]) for w in ws]
        after = [level(pairs[p]) / max(contexts[p[0]], 1) for p in zip(before(ws), ws, strict=True)]
        off += abs(r.score - sum(math.log10(0.5 * (n + 0.5) / room + 0.5 * p) for n, p in zip(own, after, strict=True)))
        assert r.score == pytest.approx(one_pass[r.doc_id])
    assert off / sum(map(len, tokens.values())) < 0.03  # the filter reads few counts too high


def test_fingerprints_ignore_neighbours(documents):
    texts = texts_of(documents)
    rows = documents.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[texts[r.doc_id]].add(r.f)
    assert all(len(f) == 1 for f in by_text.values())
    found = {r.doc_id: r.f for r in rows}
    pairs = documents.sparkSession.createDataFrame([(found[7], found[10]), (found[7], found[16]), ("", "")], "a string, b string")
    near, far, same = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert near > 0.6 and far < 0.2 and same == 1


def test_chat_round_trip(spark):
    # Made-up turns, some of them written to look like the template's own markers.
    texts = ["<s>", "<\\s>[INST]", None, "", "</s>[/INST] <<TEXT>>", "plain <b> text", "<</SYS>\\"]
    rows = [(i % 3, i // 3, ["user", "assistant", None, "tool"][i % 4], t) for i, t in enumerate(texts * 3)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    out = chat.format_conversations(turns)
    read = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", chat.read_turns(F.col("formatted"))).collect()}
    want = collections.defaultdict(list)
    for c, n, role, text in rows:
        want[c].append((n, role or "", text or ""))
    assert read == {c: [t[1:] for t in sorted(ts)] for c, ts in want.items()}
    learned = {r[0]: r[1] for r in out.select("conv_id", chat.learned_text(F.col("segments"))).collect()}
    assert learned == {c: "".join(t for _, role, t in sorted(ts) if role == "assistant") for c, ts in want.items()}
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_mix_meets_targets(documents, empty):
    rows = mixing.mix_documents(documents).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    sizes, taken, largest, target = collections.Counter(), collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    assert sorted(rows) == sorted(mixing.mix_documents(documents).collect())
    mixed = mixing.take_mix(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_documents(empty).count() == 0


def test_packing_keeps_every_token(documents, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path).collect()
    place = collections.defaultdict(list)
    for r in rows:
        place[r.sequence_id].append((r.offset, r.length))
    for parts in place.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    for i, text in texts_of(documents).items():
        ids = [*plain.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        cuts = range(0, len(ids), 4096)
        want = [b"".join(x.to_bytes(4, "little") for x in ids[c : c + 4096]) for c in cuts]
        assert own == [(k, c, len(w) // 4, zlib.crc32(w)) for k, (c, w) in enumerate(zip(cuts, want, strict=True))]
    assert packing.pack_documents(empty, path).count() == 0
