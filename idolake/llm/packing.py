"""Packing documents into fixed-length training sequences.

Documents longer than a window give whole windows first; what remains of each
is a piece shorter than a window.  Non-negative least squares then decides how
often each shallow combination of piece lengths that fills a window is used,
so that the combinations add up to the histogram of pieces.  Repeat counts are
rounded down, and the pieces they leave over are packed greedily, end to end,
cut where a window is full.

Tasks pack their own documents in groups of bounded size and hand the last,
unfilled window on to the next group, so nothing is shuffled and one sequence
per task is padded beyond the few tokens that length steps leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import word_tokenizer
from .words import slices

WINDOW = 2048
GROUP_TOKENS = 4_000_000


def combinations(steps: int, deepest: int = 3) -> np.ndarray:
    """Every way to fill ``steps`` length steps with up to ``deepest`` pieces:
    a column for each, counting the pieces of 1 .. ``steps`` steps."""
    found = []

    def extend(parts: list[int], left: int) -> None:
        if left == 0:
            found.append(np.bincount(parts, minlength=steps + 1)[1:])
        elif len(parts) < deepest:
            for part in range(parts[-1] if parts else 1, left + 1):
                if part == left or 2 * part <= left and len(parts) + 1 < deepest:
                    extend([*parts, part], left - part)

    extend([], steps)
    return np.array(found, float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by an active-set search.

    Products are summed by ``einsum``, which keeps a task to its own thread."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slopes = lambda rest: np.einsum("ij,i->j", a, rest)
    tolerance = 1e-7 * max(1.0, np.abs(slopes(b)).max(initial=0.0))
    for _ in range(3 * len(b)):
        at = np.flatnonzero(free)
        slope = np.where(free, -np.inf, slopes(b - np.einsum("ij,j->i", a[:, at], x[at])))
        if slope.max(initial=-np.inf) <= tolerance:
            break
        free[np.argmax(slope)] = True
        while True:
            at = np.flatnonzero(free)
            best = _least_squares(a[:, at], b)
            if best.min(initial=1.0) > 0:
                x[:] = 0
                x[at] = best
                break
            below = best <= 0
            share = np.min(x[at][below] / np.maximum(x[at][below] - best[below], 1e-300))
            x[at] += share * (best - x[at])
            free[at[below & (x[at] <= 1e-9)]] = False
            x[~free] = 0
            if not free.any():
                break
    return x


def _least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gram = np.einsum("ij,ik->jk", a, a)
    try:
        return np.linalg.solve(gram + 1e-9 * np.eye(len(gram)), np.einsum("ij,i->j", a, b))
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def plan_windows(lengths: np.ndarray, window: int = WINDOW, step: int = 16) -> tuple[list[np.ndarray], np.ndarray]:
    """Pieces (by index) of each window that a combination fills, and the pieces left over."""
    size = -(-lengths // step)
    order = np.argsort(size, kind="stable")
    count = np.bincount(size, minlength=window // step + 1)[1:]
    ways = _ways(window // step)
    repeats = np.floor(non_negative_least_squares(ways, count.astype(float)) + 1e-6).astype(int)
    first = np.cumsum(count) - count
    taken, filled = np.zeros_like(count), []
    for way in np.flatnonzero(repeats):
        parts = ways[:, way].astype(int)
        used = np.flatnonzero(parts)
        times = min(repeats[way], *((count[used] - taken[used]) // parts[used]))
        if times <= 0:
            continue
        columns = []
        for s in used:
            at = first[s] + taken[s]
            columns.append(order[at:at + times * parts[s]].reshape(times, parts[s]))
            taken[s] += times * parts[s]
        filled += list(np.concatenate(columns, axis=1))
    left = np.concatenate([order[f + t:f + c] for f, t, c in zip(first, taken, count)] or [order])
    return filled, left


_known: dict[int, np.ndarray] = {}


def _ways(steps: int) -> np.ndarray:
    if steps not in _known:
        _known[steps] = combinations(steps)
    return _known[steps]


class _Packer:
    """Packs one task's documents; keeps at most a group of them in memory."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pieces: list[tuple[int, int, np.ndarray, int]] = []
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        full = len(ids) // self.window * self.window
        for start in range(0, full, self.window):
            self._emit([(key, start, ids[start:start + self.window], len(ids))])
        if full < len(ids):
            self.pieces.append((key, full, ids[full:], len(ids)))

    def _emit(self, parts: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in parts:
            self.rows.append((key, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def pack(self, last: bool) -> None:
        if not self.pieces:
            return
        filled, left = plan_windows(np.array([len(p[2]) for p in self.pieces]), self.window)
        for window in filled:
            self._emit([self.pieces[i] for i in window])
        room, parts = self.window, []
        for i in left:
            key, start, ids, total = self.pieces[i]
            while len(ids):
                parts.append((key, start, ids[:room], total))
                start, ids, room = start + len(parts[-1][2]), ids[room:], room - len(parts[-1][2])
                if not room:
                    self._emit(parts)
                    room, parts = self.window, []
        self.pieces = parts
        if last and parts:
            self._emit(parts)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   end: int = 1, window: int = WINDOW) -> DataFrame:
    """Pack whole texts into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space
    between words; it is read here and sent to the workers.  Each document's ids are those of
    its text without special tokens, then ``end``; a null or empty text is
    just ``end``.

    Returns a row per piece: ``key``, ``start`` and ``length`` of the piece in
    its document, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and
    its ``sequence_id`` and ``offset``.  Every id lies in exactly one piece.
    Repeated rows and null keys are documents of their own; extra columns are
    ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(content.value)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        held = 0
        for batch in slices(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), end)
            ends = np.cumsum(lengths + 1)
            for own, a, b in zip(batch.column("key").to_pylist(), (ends - lengths - 1).tolist(), ends.tolist()):
                packer.add(own, ids[a:b])
            held += len(ids)
            if held >= GROUP_TOKENS:
                packer.pack(last=False)
                held = 0
            if len(packer.rows) >= 2000:
                yield packer.batch()
        packer.pack(last=True)
        yield packer.batch()

    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    return rows.mapInArrow(pack, "key long, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("key", key)
