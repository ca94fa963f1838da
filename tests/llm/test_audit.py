"""The filter audit against applying every order to every document."""

import random
import re
from collections import Counter
from itertools import permutations

from idolake.llm.audit import audit_filters

# Invented texts: short, repetitive, shouting, with symbols, copies, and missing.
RNG = random.Random(2)
WORDS = [f"w{i}é" for i in range(300)]


def texts():
    yield from [None, "", " \t\x0b", "same", "same", "NBSP is a letter here", "\x1c\x85 x"]
    for n in (49, 50, 51, 120):
        for pool in (WORDS, WORDS[:30], [w.upper() for w in WORDS]):
            for end in ("", " 5%", "\r\n"):
                text = " ".join(RNG.choices(pool, k=n)) + end
                yield from [text] * RNG.choice([1, 1, 2, 3])


def failures(rows):
    for i, (key, text, part) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any(k is not None and key is not None and k < key and (t or "") == text for k, t, _ in rows)
        yield {f for f, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), copy)) if failed}


def test_audit_equals_applying_every_order(spark):
    rows = [(i, t, RNG.choice([None, "", "a", "b"])) for i, t in enumerate(texts())] + [(None, "same", "a")]
    rows[3:5] = [(3, "same", "a"), (4, "same", "a")]
    labels = [(i, RNG.choice([0, 1, None]), RNG.choice([0, 1])) for i in range(0, len(rows), 2)] + [(None, 1, 1), (2, 1, 1)]
    marks = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = (good or quality == 1, bad or toxic == 1)
    marks[None] = (False, False)
    expected, shapley = Counter(), Counter()
    for (key, _, part), failed in zip(rows, failures(rows)):
        good, toxic = marks.get(key, (False, False))
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                at = (part or "", "".join(order), step)
                removed = f in failed and not gone
                expected[at, "redundant"] += f in failed and gone
                gone = gone or removed
                expected[at, "kept"] += not gone
                expected[at, "removed"] += removed
                expected[at, "unique_fails"] += failed == {f}
                expected[at, "good_lost"] += removed and good
                expected[at, "toxic_lost"] += removed and toxic
                shapley[part or "", f] += removed
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, mask int")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(docs, table).collect()
    assert len(got) == 3 * 600
    for r in got:
        at = (r.part, r.filter_order, r.step)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == expected[at, name], (at, name)
    assert audit_filters(docs.where("false"), table).count() == 0
