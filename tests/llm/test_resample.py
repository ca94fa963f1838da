"""Weights, scores and ranks against a plain version on invented texts."""

import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
import pytest

from idolake.llm.resample import ranked, resample, word_buckets

RNG = random.Random(9)


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]


def test_buckets_equal_the_checksum_of_each_word():
    texts = [None, "", "a", "b", "Ab_c-9 é ü\x00z", "x" * 64, "x" * 65 + " y", "È" * 500, "..", "end", "start"]
    buckets, counts = word_buckets(pa.array(texts).slice(1))
    assert counts.tolist() == [len(features(t)) for t in texts[1:]]
    assert buckets.tolist() == [b for t in texts[1:] for b in features(t)]


def test_resampling(spark):
    pool = [f"{a}{b}" for a in ("Über", "the", "x1", "Q") for b in range(40)]
    texts = [None, "", "!?"] + [" ".join(RNG.choices(pool, k=RNG.choice([5, 19, 20, 40]))) for _ in range(400)]
    wanted = [" ".join(RNG.choices(pool[:60], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, texts[9] * 3, 1, "x")],
                                 "doc_id long, text string, score int, key string")
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    count = lambda every: [sum(f.count(b) for f in every) for b in range(10_000)]
    rows = [features(t) for t in texts]
    s, t = count([*rows, features(texts[9] * 3)]), count(list(map(features, wanted)))
    gain = [math.floor(1000 * math.log((a + 1) * (sum(s) + 10_000) / ((b + 1) * (sum(t) + 10_000)))) for a, b in zip(t, s)]
    score = {}
    for i, row in enumerate(rows):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score[i] = sum(gain[b] for b in row) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((i for i, row in enumerate(rows) if len(row) >= 20), key=lambda i: (-score[i], i))
    rank = {i: n for n, i in enumerate(order[:len(order) * 10 // 100], 1)}
    got = {r.doc_id: r for r in resample(docs, target).collect()}
    assert len(got) == len(texts) + 1 and got[None].rank is None
    for i, row in enumerate(rows):
        assert tuple(got[i]) == (i, len(row), sum(gain[b] for b in row), score[i], rank.get(i))
    assert resample(docs.where("false"), target).count() == 0


@pytest.mark.parametrize("take", [0, 1, 333, 5000])
def test_ranks_with_many_ties(spark, take):
    rows = [(RNG.choice([1, 1, 1, 2, 5]), RNG.randrange(40)) for _ in range(2000)]
    table = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = ranked(table, ["a", "b"], take, segments=16).collect()
    assert sorted((r.rank, r.a, r.b) for r in got if r.rank) == [(n, *r) for n, r in enumerate(sorted(rows)[:take], 1)]
    assert len(got) == 2000
