"""Operators with an exact result, against brute force on small made-up rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from idolake.llm.mixing import mix, mixed_documents, target_sizes
from idolake.llm.neardup import near_duplicates
from idolake.llm.passages import drop_repeats
from idolake.llm.ring import shard_rows
from idolake.llm.topk import top_k
from idolake.llm.vectors import near_vectors

# Invented words, copies, edits, odd spacing and missing texts.
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdeéß", k=4)) for _ in range(400)]
BASE = [RNG.choices(WORDS, k=n) for n in (3, 5, 40, 90, 200, 400)]


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return words


TEXTS = [None, "", " \n\t ", "one", "One", "a b", "A  b", "x " * 60] + [
    " ".join(edited(b, n)) for b in BASE for n in (0, 0, 1, 1, 2, 4)] + [
    " ".join(BASE[3][:40] + BASE[4][50:120] + BASE[3][40:])]
SCHEMA = "doc_id long, text string, source string, component string, key int"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, [None, "a", "b", "c"][i % 4], "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(n, linked):
    label = list(range(n))
    while True:
        new = [min([label[i], *(label[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == label:
            return label
        label = new


def test_near_duplicates(documents):
    sets = [shingles(t) for t in TEXTS]
    label = components(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    got = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert [(got[3 * i].component_id, got[3 * i].n_shingles) for i in range(len(sets))] == [
        (3 * x, len(s)) for x, s in zip(label, sets)]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("bits", [64, 3])
def test_drop_repeats(documents, bits):
    """With three bits, most hashes of different words collide."""
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            gone |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        expected[3 * i] = (len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeats(documents, bits=bits).collect()} == expected


def test_mix_reaches_targets_and_cuts_texts_alike(documents):
    pieces, sizes, targets = mix(documents, block=16, shard_blocks=10)
    taken, by_source = defaultdict(int), defaultdict(int)
    source = {r.doc_id: r.source for r in documents.collect()}
    for r in pieces.collect():
        taken[r.doc_id] += r.length
        by_source[source[r.doc_id]] += r.length
    assert all(taken[r.doc_id] <= 3 * r.size for r in sizes.collect())
    assert {r.source: round(r.target) for r in targets.collect()} == dict(by_source)
    cut = defaultdict(int)
    for r in mixed_documents(documents, pieces).collect():
        assert r.text in TEXTS[r.doc_id // 3]
        cut[r.doc_id] += len(r.text.split())
    assert dict(cut) == {k: v for k, v in taken.items() if v}


def test_target_sizes_stop_at_three_times_the_source():
    assert target_sizes([10, 1000, 990]) == [30.0, 788.0, 1182.0]


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_even(documents, shards):
    rows = shard_rows(documents.unionByName(documents.limit(5)), "doc_id", shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(TEXTS) + 5
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.RandomState(0)
    centre = rng.normal(size=(40, 8))
    rows = [(i, (centre[i % 40] + rng.normal(scale=0.15, size=8)).tolist(), "x") for i in range(200)]
    rows += [(200, None, "x"), (201, [0.0] * 8, "x"), (202, [1.0] * 7 + [None], "x"),
             (203, [float("nan")] * 8, "x"), (204, rows[3][1], "x"), (205, [], "x"), (206, [1.0, 2.0], "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit string")


def test_near_vectors(points):
    rows = {r.vec_id: r.embedding for r in points.collect()}
    good = [i for i in rows if i < 200 or i == 204]
    x = np.array([rows[i] for i in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    label = components(len(good), lambda i, j: linked[i, j])
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(points).collect()}
    assert {i: got[i] for i in good} == {i: (int(linked[n].sum()) - 1, good[label[n]]) for n, i in enumerate(good)}
    assert all(got[i] == (0, i) for i in rows if i not in good)


def near_vectors_by_hand(x):
    x = x / np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    label = np.arange(len(x))
    while (new := np.where(linked, label, len(x)).min(axis=1)).tolist() != label.tolist():
        label = new
    return {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(x))}


def test_near_vectors_join_tight_groups(spark):
    """Each of 50 pairs of groups has 20 close vectors a side and farther links across."""
    rng = np.random.RandomState(5)
    rows = []
    for _ in range(50):
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        for centre in (a, 0.93 * a + np.sqrt(1 - 0.93**2) * b):
            rows += [centre + rng.normal(scale=0.005, size=64) for _ in range(20)]
    x = np.array(rows)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    across = unit[:20] @ unit[20:40].T
    assert 0.9 < across.min() and across.max() < 0.96
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert got == near_vectors_by_hand(x)


def test_near_vectors_find_rare_pairs(spark):
    """200 pairs at a cosine of 0.91 among 20,000 vectors without other links."""
    rng = np.random.RandomState(6)
    x = rng.normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=(200, 64))
    aside -= (aside * x[:200]).sum(axis=1)[:, None] * x[:200]
    x[-200:] = 0.91 * x[:200] + np.sqrt(1 - 0.91**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = near_vectors(table).where("n_links > 0 and not kept").collect()
    assert {(r.component_id, r.vec_id) for r in found} <= {(i, 19_800 + i) for i in range(200)}
    assert len(found) >= 196


def test_top_k(points):
    vectors = points.selectExpr("vec_id AS id", "embedding AS vector", "unit")
    got = {(r.query_id, r.rank): (r.id, r.score) for r in top_k(vectors.where("id % 20 = 0"), vectors, 4, tile=50).collect()}
    rows = {r.id: np.floor(256 * np.array(r.vector)) for r in vectors.where("id < 200 or id = 204").collect()}
    for q in range(0, 200, 20):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:4]
        assert [got[q, r + 1] for r in range(4)] == [(i, -s) for s, i in best]


def test_empty_tables(documents, points):
    none, no_points = documents.where("false"), points.where("false")
    assert near_duplicates(none).count() == drop_repeats(none).count() == shard_rows(none, "doc_id", 3).count() == 0
    assert near_vectors(no_points).count() == mix(none)[0].count() == 0
    vectors = no_points.selectExpr("vec_id AS id", "embedding AS vector")
    assert top_k(vectors, vectors).count() == 0
