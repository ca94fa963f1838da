"""Toxicity by maximum-scoring passages.

Labelled documents give every word, and short groups of characters anywhere in
words, log-odds of toxic against clean use, with a Dirichlet prior from its overall frequency.  A
linear scan over a text's word scores finds all its maximal-scoring passages.
How likely chance alone gives a passage that score in a text of that length
follows an extreme-value distribution, fitted on clean labelled texts; a
logistic curve turns a document's evidence into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR = 100.0
FEWEST = 4
NEUTRAL = -0.1
KNOWN_WORDS = 400_000
STEMS = (4, 5, 6)
GROUP = 5
SHORT_GROUP = 2
MARKS = re.compile(r"""[.,;:!?"'()\[\]{}*#%&$\-_~<>|/\\]+""")
#: Scripts from here on are written without spaces and with few characters a word.
UNSPACED = "\u0e00"


def units(word: bytes) -> set[str]:
    """The parts of a word between marks, in small letters, the beginnings of each,
    and all its groups of five characters, or of two where words are not spaced."""
    found = set()
    for part in MARKS.split(word.decode("utf-8", "replace").lower()):
        found.add(part)
        if len(part) > STEMS[0]:
            found.update([part[:n] for n in STEMS if len(part) > n])
            n = SHORT_GROUP if max(part) >= UNSPACED else GROUP
            found.update([part[i:i + n] for i in range(1, len(part) - n + 1)])
    return found - {""}


def log_odds(toxic: Column, clean: Column, totals: tuple[int, int], names: int) -> tuple[Column, Column]:
    """Log-odds of units from the numbers of toxic and clean documents with each, and
    whether toxic texts surely use a unit more.

    ``totals`` are the sums of those numbers over all ``names`` units.  Sure means:
    of all units, less than one would lean to toxic texts so clearly if labels
    were dealt at random."""
    every, share = toxic + clean, totals[0] / max(1, sum(totals))
    prior = 0.5 + PRIOR * every / max(1, sum(totals))
    side = lambda n, total: F.log(n + prior) - F.log(total + PRIOR + names - n - prior)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / every / max(expected, 1e-9))).otherwise(0.0)
    surprise = part(toxic, share) + part(clean, 1 - share)
    return (side(toxic, totals[0]) - side(clean, totals[1]),
            (toxic > share * every) & (surprise >= float(np.log(max(1, names)))))


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring ranges ``(first, end, score)`` in one pass.

    Each keeps the running total before and after it, and which range before it
    is the last that began lower; a new range joins back to that one, if it also
    ends higher.  Ranges passed over once are never looked at again, so time
    grows with the text."""
    total = np.cumsum(scores)
    kept: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, float(total[i] - scores[i]), float(total[i])
        at = len(kept) - 1
        while at >= 0 and kept[at][2] >= low:
            at = kept[at][4]
        while at >= 0 and kept[at][3] < high:
            first, _, low, _, before = kept[at]
            del kept[at:]
            at = before
        kept.append((first, end, low, high, at))
    return [(a, b, high - low) for a, b, low, high, _ in kept]


class _Scores(dict):
    """Scores of words, worked out when first met."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = score = max((self.odds.get(u, NEUTRAL) for u in units(word)), default=NEUTRAL)
        return score


@dataclass
class ToxicityModel:
    odds: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    curve: tuple[float, float] = (-1.0, 1.0)

    def evidence(self, score: float, words: int) -> float:
        """Minus the logarithm of how many such passages chance would give."""
        return self.decay * score - float(np.log(self.scale * max(1, words)))

    def judge(self, text: bytes, known: _Scores) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's probability and its significant passages, as word ranges."""
        words = text.split()
        scores = np.fromiter(map(known.__getitem__, words), float, len(words))
        found = [(a, b, self.evidence(s, len(words))) for a, b, s in passages(scores)]
        strong = [p for p in found if p[2] > 0]
        x = sum(p[2] for p in strong) or max((p[2] for p in found), default=self.evidence(0.0, len(words)))
        z = self.curve[0] + self.curve[1] * float(np.clip(x, -50, 50))
        return float(1 / (1 + np.exp(-z))), strong


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a small penalty."""
    a, w = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Fit on the texts of ``documents(key, text)`` by ``labels(key, toxic)``.

    About ``sample`` labels at most, chosen by a hash of the key, take part, so
    they are small enough to broadcast and texts stay where they are; rows
    without text or label do not.  Without toxic or without clean rows every
    text is judged clean."""
    labels = labels.where("toxic is not null").select("key", "toxic")
    share = sample / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = documents.where("text is not null").join(F.broadcast(labels), "key")
    rows = rows.select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("toxic").to_pylist()):
                used[0 if toxic == 1 else 1].update(set().union(*map(units, set(text.split())), {""}))
        names = list(used[0] | used[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([c[n] for n in names], pa.int64()) for c in used)], ["unit", "toxic", "clean"])

    counts = rows.mapInArrow(count, "unit string, toxic long, clean long").groupBy("unit").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    totals = tuple(n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    used = counts.where((F.col("unit") != "") & (F.col("toxic") + F.col("clean") >= FEWEST))
    odds, sure = log_odds(F.col("toxic"), F.col("clean"), totals, used.count())
    model = ToxicityModel({r.unit: r.odds for r in used.where(sure).select("unit", odds.alias("odds")).collect()})
    counts.unpersist()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model.odds)
        for batch in batches:
            out = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                scores = np.fromiter(map(known.__getitem__, words), float, len(words))
                out.append((len(words), max((p[2] for p in passages(scores)), default=0.0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.float64())], ["toxic", "words", "best"])

    fitted = rows.mapInArrow(best, "toxic int, words long, best double").collect()
    toxic, words, score = (np.array([r[i] for r in fitted], float) for i in range(3))
    clean = toxic != 1
    if not len(fitted) or clean.all() or not clean.any():
        return ToxicityModel({}, curve=(-5.0, 0.0))
    # Best scores in clean texts fall off exponentially; their mean gives the decay,
    # and text lengths the scale.
    model.decay = float(min(1.0, 1 / max(score[clean].mean(), 1e-3)))
    model.scale = float(clean.sum() / (np.maximum(words[clean], 1) * np.exp(-model.decay * score[clean])).sum())
    x = np.array([model.evidence(s, int(w)) for s, w in zip(score, words)])
    model.curve = _logistic(np.clip(x, -50, 50), (toxic == 1).astype(float))
    return model


def judge_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(key, score, passages)`` for every row of ``documents``.

    ``score`` is the probability that a reader would call the text toxic, and
    ``passages`` its significant passages: ``first`` and ``end`` word and
    ``evidence``.  Whole texts are read.  A null or empty text has no passage
    and the score of one without evidence.  Keys may be null or repeat; extra
    columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model.odds)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            found = [model.judge(t.as_py(), known) for t in texts]
            spans = [[{"first": a, "end": b, "evidence": e} for a, b, e in p] for _, p in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([s for s, _ in found], pa.float64()), pa.array(spans, pa.list_(
                    pa.struct([("first", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])))],
                ["key", "score", "passages"])

    return (documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
            .mapInArrow(judge, "key long, score double, "
                               "passages array<struct<first: int, end: int, evidence: double>>")
            .withColumnRenamed("key", key))
