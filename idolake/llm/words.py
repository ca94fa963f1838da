"""Words of whole texts, found and hashed in numpy straight from Arrow buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return, so byte offsets cut UTF-8 safely.  Texts go through in slices
of bounded size; a slice holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_RANDOM = np.random.RandomState(20).randint(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_RANDOM[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_powers = np.ones(1, np.uint64)
SHORT_WORD = 64
#: Keeps the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (null: empty)."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice take about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def carried(documents: DataFrame, names: Sequence[str]) -> tuple[list[Column], str]:
    """Columns that a per-text function returns unchanged: how to select them
    under names that clash with nothing, and their part of its schema."""
    fields = {f.name: f.dataType.simpleString() for f in documents.schema}
    return ([documents[n].alias(f"_{i}") for i, n in enumerate(names)],
            "".join(f", _{i} {fields[n]}" for i, n in enumerate(names)))


def renamed(names: Sequence[str]) -> list[Column]:
    """Carried columns under their own names again."""
    return [F.col(f"_{i}").alias(n) for i, n in enumerate(names)]


@dataclass
class Words:
    """Words of several texts: byte spans, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        global _powers
        if not len(self.start):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        at = np.zeros(n, np.int64)
        at[self.start] = self.start
        place = np.arange(n) - np.maximum.accumulate(at)
        place[_SPACE[self.data]] = 0
        longest = int((self.end - self.start).max())
        if longest > len(_powers):
            _powers = powers(2 * longest)
        place[:self.start[0]] = 0
        return mix(np.add.reduceat(_RANDOM[self.data] * _powers[place], self.start)
                   + (self.end - self.start).astype(np.uint64))

    def checks(self) -> np.ndarray:
        """A second 64-bit hash of each word, independent of the first."""
        data, length = np.concatenate([self.data, np.zeros(8, np.uint8)]), self.end - self.start
        out = mix(length.astype(np.uint64) + np.uint64(11))
        eights = eight_bytes(data)
        at = np.flatnonzero(length <= SHORT_WORD)
        for done in range(0, SHORT_WORD, 8):
            at = at[length[at] > done]
            out[at] = mix(out[at] * _BASE ^ eights[self.start[at] + done] & FIRST_BYTES[np.minimum(length[at] - done, 8)])
        for i in np.flatnonzero(length > SHORT_WORD):
            digest = blake2b(self.data[self.start[i]:self.end[i]], digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; ``data`` ends with eight spare bytes."""
    return np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,), writeable=False)


def words(column: pa.Array, lower: bool = False) -> Words:
    """The words of each text in ``column``; ``lower`` maps A-Z to a-z first."""
    data, offsets = utf8(column)
    if lower:
        data = LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))
