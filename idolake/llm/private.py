"""Personal data by fixed patterns and a linear-chain conditional random field.

Four patterns find plain e-mail addresses, IP addresses, card and phone
numbers.  A conditional random field over the shapes of words and of their
neighbours, trained from a small labelled table and decoded by Viterbi's
algorithm in numpy batches, adds spans in other spellings, such as phone
numbers without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import carried, renamed

KINDS = ("email", "ip", "card", "phone")
TAGS = ("none", *KINDS)
FEATURES = 4096
AROUND = 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: at each '@', the name before it and the domain after it."""
    done = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at:
            done = found.end()
            yield start, done


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the patterns find, by start, then kind as listed."""
    spans = [(a, b, "email") for a, b in emails(text)] if "@" in text else []
    spans += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(*m.span(), "card") for m in _CARD.finditer(text)
              if 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> str:
    """Letters as a, digits as 0, runs of three or more shortened to three."""
    out = re.sub("[0-9]", "0", re.sub(r"[^\W\d_]", "a", word))
    return re.sub(r"(.)\1{3,}", r"\1\1\1+", out)[:24]


def word_features(word: str) -> list[str]:
    """What the field sees of one word."""
    digits = digits_of(word)
    own = [f"shape {shape(word)}", f"digits {min(len(digits), 20)}", f"first {word[:1]}",
           f"at {'@' in word} {'.' in word.partition('@')[2]}"]
    if 3 <= len(word) <= 8 and word.strip(":.").isalpha():
        own.append(f"word {word.strip(':.').lower()}")
    if len(digits) >= 14:
        own.append(f"check {luhn(digits)}")
    if word.count(".") == 3:
        own.append(f"parts {all(p and len(p) < 4 and int(p) < 256 for p in map(digits_of, word.split('.')))}")
    return own


_known: dict[str, list[np.ndarray]] = {}


def _numbers(words: list[str]) -> list[np.ndarray]:
    """Feature numbers of each word: its own and its two neighbours'."""
    def of(word: str) -> list[np.ndarray]:
        if word not in _known:
            if len(_known) > 50_000:
                _known.clear()
            own = word_features(word)
            _known[word] = [np.array([crc32(f"{i}{x}".encode()) % FEATURES for x in own]) for i in (-1, 0, 1)]
        return _known[word]

    seen = [of(w) for w in ["", *words, ""]]
    return [np.concatenate([a[0], b[1], c[2]]) for a, b, c in zip(seen, seen[1:], seen[2:])]


class Field:
    """Weights of features and of neighbouring tags."""

    def __init__(self) -> None:
        self.unary = np.zeros((FEATURES, len(TAGS)))
        self.pair = np.zeros((len(TAGS), len(TAGS)))

    def scores(self, sentences: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores, sentences x positions x tags, and sentence lengths."""
        length = np.array([len(s) for s in sentences])
        out = np.zeros((len(sentences), length.max(initial=1), len(TAGS)))
        flat = [f for s in sentences for f in s]
        cuts = np.cumsum([0, *map(len, flat)])[:-1]
        inside = np.arange(out.shape[1]) < length[:, None]
        out[inside] = np.add.reduceat(self.unary[np.concatenate(flat)], cuts, axis=0)
        return out, length

    def decode(self, sentences: list[list[np.ndarray]]) -> list[list[int]]:
        """The best tags of each sentence, all sentences step by step together."""
        score, length = self.scores(sentences)
        best, back = score[:, 0], []
        for t in range(1, score.shape[1]):
            ways = best[:, :, None] + self.pair
            inside = (t < length)[:, None]
            back.append(np.where(inside, ways.argmax(axis=1), np.arange(len(TAGS))))
            best = np.where(inside, ways.max(axis=1) + score[:, t], best)
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        path = np.array(tags[::-1]).T
        return [row[:n].tolist() for row, n in zip(path, length)]

    def train(self, sentences: list[list[np.ndarray]], tags: list[list[int]], rounds: int = 150,
              rate: float = 0.5, penalty: float = 1e-4) -> None:
        """Raise the likelihood of the labelled tags by adaptive gradient steps."""
        square_u, square_p = np.full_like(self.unary, 1e-8), np.full_like(self.pair, 1e-8)
        flat = np.concatenate([f for s in sentences for f in s])
        owner = np.repeat(np.arange(sum(map(len, sentences))), [len(f) for s in sentences for f in s])
        for _ in range(rounds):
            score, length = self.scores(sentences)
            n, steps, k = score.shape
            fore, aft = np.zeros_like(score), np.zeros_like(score)
            fore[:, 0] = score[:, 0]
            total = lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + m.squeeze(axis)
            for t in range(1, steps):
                fore[:, t] = np.where((t < length)[:, None], total(fore[:, t - 1, :, None] + self.pair, 1) + score[:, t], fore[:, t - 1])
            for t in range(steps - 2, -1, -1):
                aft[:, t] = np.where((t + 1 < length)[:, None], total(self.pair + (score[:, t + 1] + aft[:, t + 1])[:, None], 2), 0)
            whole = total(fore[:, -1], 1)
            inside = np.arange(steps) < length[:, None]
            unary = np.exp(fore + aft - whole[:, None, None])[inside]
            unary[np.arange(len(unary)), np.concatenate(tags)] -= 1
            pair = np.zeros_like(self.pair)
            for t in range(1, steps):
                at = t < length
                pair += np.exp(fore[at, t - 1, :, None] + self.pair + (score[at, t] + aft[at, t])[:, None]
                               - whole[at, None, None]).sum(axis=0)
            for own in tags:
                np.add.at(pair, (own[:-1], own[1:]), -1)
            slope = np.zeros_like(self.unary)
            np.add.at(slope, flat, unary[owner])
            for weight, g, square in ((self.unary, slope, square_u), (self.pair, pair, square_p)):
                g = g / n + penalty * weight
                square += g * g
                weight -= rate * g / np.sqrt(square)


def labelled_examples(n: int = 600, seed: int = 5) -> list[tuple[str, str]]:
    """A small labelled table, ``(kind, text)`` with the data between braces.

    All of it is made up.  Numbers that are no personal data carry ``none``."""
    rng = np.random.RandomState(seed)
    number = lambda k: "".join(map(str, rng.randint(0, 10, k)))

    def card() -> str:
        body = "4" + number(14)
        return next(body + str(c) for c in range(10) if luhn(body + str(c)))

    def bad_card() -> str:
        good = card()
        return good[:-1] + str((int(good[-1]) + rng.randint(1, 10)) % 10)

    part = lambda: str(rng.randint(1, 256))
    name = lambda: "".join(rng.choice(list("abdeiklmnorstu"), rng.randint(3, 9)))
    makers = [
        ("phone", lambda: f"{{({number(3)}) {number(3)}-{number(4)}}}"),
        ("phone", lambda: f"{{+1 ({number(3)}) {number(3)}-{number(4)}}}"),
        ("phone", lambda: f"{{{number(3)}-{number(3)}-{number(4)}}}"),
        ("phone", lambda: f"{{+{number(2)} {number(3)} {number(7)}}}"),
        ("email", lambda: f"{{{name()}.{number(2)}@{name()}.example.com}}"),
        ("email", lambda: f"{{{name()}@{name()}.example}}"),
        ("ip", lambda: f"{{{part()}.{part()}.{part()}.{part()}}}"),
        ("card", lambda: f"{{{card()}}}"),
        ("card", lambda: "{" + " ".join(re.findall("....", card())) + "}"),
        ("none", lambda: number(rng.randint(1, 14))),
        ("none", bad_card),
        ("none", lambda: " ".join(re.findall("....", bad_card()))),
        ("none", lambda: f"{number(4)}-{number(2)}-{number(2)}"),
        ("none", lambda: f"{number(2)}:{number(2)}"),
        ("none", lambda: f"{number(1)}.{number(2)}.{number(1)}"),
        ("none", lambda: f"{rng.randint(256, 999)}.{number(3)}.{rng.randint(256, 999)}.{number(3)}"),
        ("none", lambda: f"{number(3)}-{number(4)}"),
        ("none", lambda: f"@{name()}"),
        ("none", lambda: f"{name()}{number(2)}"),
        ("none", lambda: f"${number(3)}.{number(2)}"),
        ("none", lambda: f"{number(3)} {number(3)} {number(3)}"),
    ]
    words = lambda: " ".join(name() for _ in range(rng.randint(1, 5)))
    return [(kind, f"{words()} {make()}{rng.choice(['', '', '.', ','])} {words()}")
            for kind, make in (makers[i % len(makers)] for i in range(n))]


def train_field(examples: list[tuple[str, str]]) -> Field:
    """Learn from ``(kind, text)`` rows whose personal data stands between braces."""
    sentences, tags = [], []
    for kind, text in examples:
        inside, own, plain = False, [], []
        for word in text.split():
            inside |= "{" in word
            own.append(TAGS.index(kind) if inside else 0)
            inside &= "}" not in word
            plain.append(word.replace("{", "").replace("}", ""))
        sentences.append(_numbers(plain))
        tags.append(own)
    field = Field()
    field.train(sentences, tags)
    return field


def _neighbourhoods(text: str) -> list[list[re.Match]]:
    """Words with a digit or '@', each with a few words on either side."""
    if not re.search("[0-9@]", text):
        return []
    out, end = [], -1
    words = list(_WORD.finditer(text))
    for i in (i for i, w in enumerate(words) if re.search("[0-9@]", w[0])):
        first, last = max(i - AROUND, 0), min(i + AROUND + 1, len(words))
        if first <= end:
            out[-1] += words[end:last]
        else:
            out.append(words[first:last])
        end = max(end, last)
    return out


def field_spans(field: Field, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """``(start, end, kind)`` of what the field finds in each text."""
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    places = [(i, words) for i, text in enumerate(texts) for words in _neighbourhoods(text)]
    places.sort(key=lambda p: len(p[1]))
    for a in range(0, len(places), 512):
        part = places[a:a + 512]
        decoded = field.decode([_numbers([w[0] for w in words]) for _, words in part])
        for (i, words), tags in zip(part, decoded):
            for tag, run in groupby(zip(tags, words), key=lambda x: x[0]):
                run = [w for _, w in run]
                start, end = run[0].start(), run[-1].end()
                text = texts[i][start:end]
                end -= len(text) - len(text.rstrip(".,;:!?\"')]}"))
                start += len(text) - len(text.lstrip("\"'[{,;:"))
                if tag and start < end and re.search("[0-9@]", texts[i][start:end]):
                    found[i].append((start, end, TAGS[tag]))
    return found


def apart(found: list[tuple[int, int, str]], taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans of ``found`` that touch none of ``taken``, which are sorted by start."""
    starts = [s[0] for s in taken]
    reach = list(accumulate((s[1] for s in taken), max))
    before = lambda s: bisect_left(starts, s[1])
    return [s for s in found if not (n := before(s)) or reach[n - 1] <= s[0]]


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping
    spans the first counts."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
            at = end
    return "".join([*parts, text[at:]])


def find_private(documents: DataFrame, field: Field, key: str = "doc_id", text: str = "text",
                 carry: Sequence[str] = (), masked: bool = False) -> DataFrame:
    """``(key, text, plain, spans)`` for every row of ``documents``, and its columns ``carry``.

    Both lists hold ``start``, ``end`` (in characters, end exclusive) and
    ``kind``, in order: ``plain`` what the patterns find, ``spans`` that and
    whatever the field adds without touching it.  If ``masked``, ``text`` has all
    ``spans`` replaced (see :func:`mask`).  Null and empty texts have no spans.  Keys may be null or repeat; extra columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    listed = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in r] for r in rows], kind)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = pc.fill_null(part.column("text"), "").to_pylist()
                plain = [plain_spans(t) for t in texts]
                every = [sorted(p + apart(more, p), key=lambda s: (s[0], KINDS.index(s[2])))
                         for p, more in zip(plain, field_spans(field, texts))]
                shown = part.column("text")
                if masked:
                    shown = pa.array([None if t is None else mask(t, e) for t, e in zip(shown.to_pylist(), every)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), shown, listed(plain), listed(every), *part.columns[2:]],
                    ["key", "text", "plain", "spans", *part.schema.names[2:]])

    spans = "array<struct<start: int, end: int, kind: string>>"
    more, schema = carried(documents, carry)
    return (documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"), *more)
            .mapInArrow(find, f"key long, text string, plain {spans}, spans {spans}{schema}")
            .select(F.col("key").alias(key), "text", "plain", "spans", *renamed(carry)))
