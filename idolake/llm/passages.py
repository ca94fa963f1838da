"""Removing long word sequences that repeat, by De Bruijn compaction.

Every run of ``window`` consecutive words is an edge of a De Bruijn graph.
Edges in a row that share their smallest inner word group (the anchor) form a
path without branches inside, so they travel as one path: a hash of its words
and the source coordinates of where it begins.  Equal windows have equal
anchors, therefore

* a path whose anchor occurs once in the corpus repeats nothing;
* of equal paths, all but the one with the first coordinates are repeats;
* where different paths share an anchor the graph branches, and only there the
  windows of each path's first place are compared one by one.

Equal means that two independent 64-bit hashes of the source words agree.  A word
is removed if a repeated window covers it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import mix, powers, slices, words

ANCHOR = 6
_STEP = np.uint64(0xA0761D6478BD642F)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


class _Sequence:
    """Two hashes of any word range of several texts.  The first may keep fewer
    ``bits``, which costs time and no precision."""

    def __init__(self, column: pa.Array, bits: int = 64):
        found = words(column)
        self.first, each, self.mask = found.first, found.hashes(), np.uint64(2**bits - 1)
        weights, self.back = powers(len(each), _STEP), powers(len(each) + 1, _BACK)
        self.sums, self.check_sums = (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * weights, dtype=np.uint64)])
            for own in (each, found.checks()))

    def hash(self, start: np.ndarray, length) -> np.ndarray:
        return self._of(self.sums, start, length) & self.mask

    def check(self, start: np.ndarray, length) -> np.ndarray:
        return self._of(self.check_sums, start, length)

    def _of(self, sums: np.ndarray, start: np.ndarray, length) -> np.ndarray:
        return mix((sums[start + length] - sums[start]) * self.back[start] + np.asarray(length).astype(np.uint64))

    def starts(self, window: int) -> np.ndarray:
        """First words of all windows that lie in one text."""
        n = np.maximum(np.diff(self.first) - window + 1, 0)
        ends = np.cumsum(n)
        return np.repeat(self.first[:-1] - (ends - n), n) + np.arange(n.sum())


def paths(documents: DataFrame, window: int, bits: int = 64) -> DataFrame:
    """``(anchor, path, check, key, start, n)`` for ``(key, text)``: ``n`` windows from
    word ``start`` on whose smallest word group is the same one."""
    width = window - ANCHOR + 1

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = _Sequence(batch.column("text"), bits)
            at = text.starts(window)
            if not len(at):
                continue
            groups = text.hash(np.arange(len(text.sums) - ANCHOR), ANCHOR)
            least, reach = groups, 1
            while reach < width:
                more = min(reach, width - reach)
                least, reach = np.minimum(least[:-more], least[more:]), reach + more
            least = least[at]
            place = np.zeros(len(at), np.int64)
            for i in reversed(range(width)):
                np.putmask(place, groups[at + i] == least, at + i)
            begin = np.flatnonzero(np.diff(place, prepend=-1) | (np.diff(at, prepend=-2) != 1))
            n = np.diff(begin, append=len(at))
            start = at[begin]
            row = np.searchsorted(text.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[begin].view(np.int64)),
                 pa.array(text.hash(start, n + window - 1).view(np.int64)),
                 pa.array(text.check(start, n + window - 1).view(np.int64)),
                 batch.column("key").take(pa.array(row)), pa.array((start - text.first[row]).astype(np.int32)),
                 pa.array(n.astype(np.int32))], ["anchor", "path", "check", "key", "start", "n"])

    return documents.mapInArrow(compact, "anchor long, path long, check long, key long, start int, n int")


def _windows(documents: DataFrame, window: int, bits: int) -> DataFrame:
    """``(hash, check, key, start)`` of the windows that ``spans`` of each text name."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = _Sequence(batch.column("text"), bits)
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).to_numpy(zero_copy_only=False))
            span = spans.flatten().to_numpy()
            start, n = span // 64, span % 64
            ends = np.cumsum(n)
            at = np.repeat(start - (ends - n), n) + np.arange(n.sum())
            row = np.repeat(row, n)
            first = text.first[row] + at
            yield pa.RecordBatch.from_arrays(
                [pa.array(text.hash(first, window).view(np.int64)), pa.array(text.check(first, window).view(np.int64)),
                 batch.column("key").take(pa.array(row)), pa.array(at.astype(np.int32))],
                ["hash", "check", "key", "start"])

    return documents.mapInArrow(cut, "hash long, check long, key long, start int")


def _span(length) -> F.Column:
    return (F.col("start").cast("long") * 64 + length).alias("span")


def repeated_spans(documents: DataFrame, window: int = 20, bits: int = 64) -> DataFrame:
    """``(key, span)`` for ``(key, text)``: every ``span`` is ``64 * start +
    length`` of words that repeated windows cover."""
    every = paths(documents, window, bits)
    # Stored, so that Spark sees both sides' sizes and can split a common anchor's rows.
    often = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor"),
                   "common-anchors")
    shared = stored(every.join(often, "anchor", "left_semi"), "shared-paths")
    place = F.struct("key", "start")
    first = stored(shared.groupBy("anchor", "path", "check").agg(
        F.min(F.struct("key", "start", "n")).alias("first"), F.count(F.lit(1)).alias("times")), "first-paths")
    later = (shared.join(first.where("times > 1"), ["anchor", "path", "check"])
             .where(place != F.struct("first.key", "first.start"))
             .select("key", _span(F.col("n") + window - 1)))

    branches = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("ways")).where("ways > 1")
    open_ = (first.join(branches, "anchor", "left_semi").select("first.*")
             .groupBy("key").agg(F.collect_list(_span(F.col("n"))).alias("spans")))
    windows = stored(_windows(documents.join(open_, "key"), window, bits), "branch-windows")
    earliest = (windows.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                .where("times > 1"))
    again = (windows.join(earliest, ["hash", "check"]).where(place != F.col("first"))
             .select("key", _span(F.lit(window))))
    return later.unionByName(again)


def drop_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 window: int = 20, bits: int = 64) -> DataFrame:
    """``(key, n_words, n_removed, text)`` for every row of ``documents``.

    A word goes if it lies in ``window`` consecutive words that also start
    earlier: in a text with a smaller key, or before in the same text.  The
    words that stay are joined by single spaces.  Null and empty texts have no
    words and become empty.  Rows with a null key are left whole and take no
    part in the comparison.  Keys are whole numbers, one for each text; rows that share
    a key all lose what any of them has to lose.  Extra columns are ignored.
    ``window`` is 7 to 37 words.  ``bits`` shortens the first of the two hashes.
    """
    if not ANCHOR < window <= 37:
        raise ValueError("window must be 7 to 37 words")
    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    spans = (repeated_spans(rows.where("key is not null"), window, bits)
             .groupBy("key").agg(F.collect_list("span").alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out, counts, removed = [], [], []
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
            for own, found in zip(texts, batch.column("spans")):
                own = own.split()
                counts.append(len(own))
                if found.is_valid:
                    span = found.values.to_numpy()
                    edge = np.zeros(len(own) + 64, np.int64)
                    np.add.at(edge, span // 64, 1)
                    np.add.at(edge, span // 64 + span % 64, -1)
                    own = list(compress(own, np.cumsum(edge)[:len(own)] == 0))
                removed.append(counts[-1] - len(own))
                out.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(out, pa.binary()).cast(pa.string())], ["key", "n_words", "n_removed", "text"])

    return (rows.join(spans, "key", "left").select("key", "text", "spans")
            .mapInArrow(keep, "key long, n_words long, n_removed long, text string")
            .withColumnRenamed("key", key))
