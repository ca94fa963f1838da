"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and gives each byte
position probabilities of the languages; a document's probabilities are the
mean over all its positions.  Its state starts anew with each word, so a worker runs
it once per distinct word.  Weights are learnt in numpy by backpropagation
through time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import carried, renamed, slices

HIDDEN = 16
LONGEST = 24
PER_TEXT = 200
KNOWN_WORDS = 250_000
UNKNOWN = "und"
LETTER = r"\p{L}"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _pieces(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, padded with 0, and their lengths."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    table = np.frombuffer(b"".join(w.ljust(int(length.max(initial=1)), b"\0") for w in words), np.uint8)
    return table.reshape(len(words), -1), length


class ByteNetwork:
    """Weights of both directions and of the layer that labels positions."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.RandomState(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape: rng.normal(scale=0.3, size=shape).astype(np.float32)
        # For each direction: update, reset and candidate parts side by side.
        self.weights = [w for _ in range(2) for w in (draw(256, 3 * hidden), draw(hidden, 3 * hidden))]
        self.weights += [draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32)]

    def _read(self, table: np.ndarray, length: np.ndarray, way: int) -> list[tuple]:
        """States along one direction, with what backpropagation needs."""
        h, (inputs, own) = self.hidden, self.weights[2 * way:2 * way + 2]
        state, steps = np.zeros((len(table), h), np.float32), []
        for t in range(table.shape[1])[::-1 if way else 1]:
            x, inside = inputs[table[:, t]], (t < length)[:, None]
            gates = _sigmoid(x[:, :2 * h] + state @ own[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + (reset * state) @ own[:, 2 * h:])
            after = np.where(inside, state + update * (new - state), state)
            steps.append((t, state, update, reset, new, inside, after))
            state = after
        return steps

    def label(self, table: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, list[list[tuple]], np.ndarray]:
        """Probabilities at every position: rows, positions, languages."""
        ways = [self._read(table, length, way) for way in (0, 1)]
        states = np.zeros((*table.shape, 2 * self.hidden), np.float32)
        for way, steps in enumerate(ways):
            for step in steps:
                states[:, step[0], way * self.hidden:(way + 1) * self.hidden] = step[-1]
        z = states @ self.weights[4] + self.weights[5]
        e = np.exp(z - z.max(axis=2, keepdims=True))
        return e / e.sum(axis=2, keepdims=True), ways, states

    def gradients(self, table: np.ndarray, length: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross-entropy over all positions."""
        h = self.hidden
        chance, ways, states = self.label(table, length)
        inside = (np.arange(table.shape[1]) < length[:, None]).astype(np.float32)
        error = chance.copy()
        error[np.arange(len(table)), :, target] -= 1
        error *= (inside / inside.sum())[:, :, None]
        flat = error.reshape(-1, error.shape[2])
        out = [np.zeros_like(w) for w in self.weights]
        out[4], out[5] = states.reshape(-1, 2 * h).T @ flat, flat.sum(axis=0)
        back = error @ self.weights[4].T
        for way, steps in enumerate(ways):
            own = self.weights[2 * way + 1]
            later = np.zeros((len(table), h), np.float32)
            for t, state, update, reset, new, within, _ in reversed(steps):
                grown = later + back[:, t, way * h:(way + 1) * h]
                moved = np.where(within, grown, 0)
                to_new = moved * update * (1 - new * new)
                through = to_new @ own[:, 2 * h:].T
                to_gates = np.concatenate([moved * (new - state) * update * (1 - update),
                                           through * state * reset * (1 - reset)], axis=1)
                np.add.at(out[2 * way], table[:, t], np.concatenate([to_gates, to_new], axis=1))
                out[2 * way + 1][:, :2 * h] += state.T @ to_gates
                out[2 * way + 1][:, 2 * h:] += (reset * state).T @ to_new
                later = np.where(within, moved * (1 - update) + through * reset
                                 + to_gates @ own[:, :2 * h].T, grown)
        return out

    def train(self, words: list[bytes], target: np.ndarray, rounds: int = 300, batch: int = 512,
              rate: float = 0.02, seed: int = 1) -> None:
        """Adaptive-moment steps on random batches."""
        rng = np.random.RandomState(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for turn in range(1, rounds + 1):
            pick = rng.randint(0, len(words), batch)
            table, length = _pieces([words[i] for i in pick])
            for i, slope in enumerate(self.gradients(table, length, target[pick])):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.01 * (slope * slope - square[i])
                self.weights[i] -= (rate * (1 - turn / rounds) * (mean[i] / (1 - 0.9**turn))
                                    / (np.sqrt(square[i] / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)

    def sums(self, words: list[bytes]) -> np.ndarray:
        """For each word, its position probabilities added up, and its number of positions."""
        cut = [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
        owner = np.repeat(np.arange(len(words)), [-(-len(w) // LONGEST) for w in words])
        out = np.zeros((len(words), len(self.languages) + 1))
        order = np.argsort(np.fromiter(map(len, cut), np.int64, len(cut)), kind="stable")
        for a in range(0, len(cut), 1024):
            at = order[a:a + 1024]
            table, length = _pieces([cut[i] for i in at])
            chance = self.label(table, length)[0]
            chance[np.arange(table.shape[1]) >= length[:, None]] = 0
            np.add.at(out, owner[at], np.concatenate([chance.sum(axis=1), length[:, None]], axis=1))
        return out


def train_language(labelled: DataFrame, documents: int = 4000, words: int = 40_000) -> ByteNetwork:
    """Learn from ``(key, text, lang)``; rows without text or language do not count.

    At most about ``documents`` rows take part, spread evenly over the
    languages and chosen by a hash of the key, and at most ``words`` word
    occurrences of each language, ``PER_TEXT`` from each text.  Runs without spaces
    that are longer than ``LONGEST`` bytes count as several words."""
    rows = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([])
    part = F.lit(0)
    for lang, n in counts.items():
        part = F.when(F.col("lang") == lang, F.lit(int(1e6 * min(1.0, documents / len(counts) / n)))).otherwise(part)
    # A few hundred words from anywhere in a text tell its language.
    runs = F.regexp_extract_all("text", F.lit(rf"\S{{1,{LONGEST}}}"), F.lit(0))
    spread = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < part).select(
        "lang", F.slice(F.shuffle(runs, 1), 1, PER_TEXT).alias("words"))
    found: dict[str, list[bytes]] = {lang: [] for lang in languages}
    for row in spread.orderBy(F.xxhash64("words")).toLocalIterator():
        if len(found[row.lang]) < words:
            found[row.lang] += [w[i:i + LONGEST] for w in map(str.encode, row.words)
                                for i in range(0, len(w), LONGEST)][:PER_TEXT]
    network = ByteNetwork(languages)
    # Every language weighs the same: short lists repeat.
    every = [(w, i) for i, lang in enumerate(languages) for w in
             (found[lang] * (words // max(1, len(found[lang])) + 1))[:words]]
    if every:
        network.train([w for w, _ in every], np.array([i for _, i in every]))
    return network


def identify_language(documents: DataFrame, network: ByteNetwork, key: str = "doc_id",
                      text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``(key, lang_pred, score)`` for every row of ``documents``, and its columns ``carry``.

    ``lang_pred`` is the language with the highest mean probability over all
    byte positions of the whole text, and ``score`` that probability.  Null texts and texts
    without a letter give ``und`` and 0, as does a network that knows no
    language.  Keys may be null or repeat; extra columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[bytes, int] = {}
        table, used = np.zeros((1024, len(network.languages) + 1)), 0
        for part in slices(batches):
            texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
            if len(place) > KNOWN_WORDS:
                place, used = {}, 0
            words, ends = [], []
            for own in texts:
                words += own.split() or [b"?"]
                ends.append(len(words))
            new = [w for w in dict.fromkeys(words) if w not in place]
            while used + len(new) > len(table):
                table = np.concatenate([table, np.zeros_like(table)])
            if new:
                table[used:used + len(new)] = network.sums(new)
                place.update(zip(new, range(used, used + len(new))))
                used += len(new)
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            total = np.add.reduceat(table[at], [0, *ends[:-1]], axis=0)
            chance = total[:, :-1] / total[:, -1:]
            best = chance.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("letters"),
                 pa.array([network.languages[i] for i in best]), pa.array(chance.max(axis=1)),
                 *part.columns[3:]],
                ["key", "letters", "lang_pred", "score", *part.schema.names[3:]])

    more, schema = carried(documents, carry)
    rows = documents.select(
        documents[key].cast("long").alias("key"), documents[text].alias("text"),
        F.coalesce(documents[text].rlike(LETTER), F.lit(False)).alias("letters"), *more)
    if network.languages:
        rows = rows.mapInArrow(identify, "key long, letters boolean, lang_pred string, score double" + schema)
    else:
        rows = rows.withColumns({"letters": F.lit(False), "lang_pred": F.lit(""), "score": F.lit(0.0)})
    return rows.select(F.col("key").alias(key),
                       F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), *renamed(carry))
