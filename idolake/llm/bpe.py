"""Byte-pair encoding of whole texts by tree concatenation, and decoding.

Texts too long for one task are cut into pieces that are encoded in parallel,
each as a text of its own.  Neighbours are then joined pairwise, level by
level.  Where a cut went through a word, the ids around the join are encoded
again in a window that doubles until its first and last id agree with the two
sides; the ids beyond then hold too, because byte-pair merges across the end of
an id depend on that id and its neighbour alone.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .tokens import WordTokenizer, word_tokenizer
from .words import slices

PIECE = 32_768
DECODED = 500_000
#: Jamo that a preceding letter may combine with, though they are letters themselves.
JAMO = ("\u1100", "\u11ff")


class Joiner:
    """Joins the ids of two texts to those of the text that both make up."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        rules = json.loads(content)
        self.suffix = rules["model"].get("end_of_word_suffix")
        if not self.suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        self.names = {i: t for t, i in rules["model"]["vocab"].items()}
        bare = rules | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [],
                        "truncation": None, "padding": None}
        closed = Tokenizer.from_str(json.dumps(bare))
        bare["model"] = rules["model"] | {"end_of_word_suffix": None}
        self.models = {True: closed, False: Tokenizer.from_str(json.dumps(bare))}

    def _closes(self, token: int) -> bool:
        return self.names.get(token, self.suffix).endswith(self.suffix)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of a text that was cut inside a word into ``left`` and ``right``."""
        if not left or not right:
            return left + right
        first = len(left) - 1
        while first and not self._closes(left[first - 1]):
            first -= 1
        last = 1
        while last < len(right) and not self._closes(right[last - 1]):
            last += 1
        # The last id on the left took the cut for the end of a word, so it never counts as agreeing.
        size = 2
        while True:
            a, b = max(first, len(left) - size), min(last, size)
            names = [self.names[i] for i in left[a:] + right[:b]]
            closed = names[-1].endswith(self.suffix)
            text = "".join(n.removesuffix(self.suffix) for n in names)
            ids = self.models[closed].encode(text, add_special_tokens=False).ids
            if (a == first or ids[0] == left[a]) and (b == last or ids[-1] == right[b - 1]):
                return left[:a] + ids + right[b:]
            size *= 2

    def tree(self, pieces: list[list[int]], inside: list[bool]) -> list[int]:
        """Ids of the text of all pieces; ``inside`` says which begin inside a word."""
        while len(pieces) > 1:
            pairs = range(0, len(pieces) - 1, 2)
            joined = [self.join(pieces[i], pieces[i + 1]) if inside[i + 1] else pieces[i] + pieces[i + 1]
                      for i in pairs]
            pieces, inside = joined + pieces[2 * len(joined):], inside[::2]
        return pieces[0] if pieces else []


@lru_cache(maxsize=1)
def joiner(content: str) -> Joiner:
    return Joiner(content)


def cut(text: str, tokenizer: WordTokenizer, size: int = PIECE) -> list[tuple[str, bool]]:
    """``text`` in pieces of about ``size`` characters, and whether each begins inside a word.

    Cuts lie before white space or, in longer text without any, between two
    characters far from marks that could tie them to others: apostrophes, parts
    of special tokens, and characters that combine.  Where there is no such
    place, a piece is longer."""
    rules = tokenizer.tokenizer
    special = [t.content for t in rules.get_added_tokens_decoder().values()]
    marks = re.escape("".join(sorted({c for t in special for c in t if not c.isalnum()} | {"'"})))
    far = max([8, *map(len, special)])
    place = re.compile(rf"(?=[ \t-\r])|(?<=[^\s{marks}]{{{far}}})(?=[^\s{marks}]{{{far}}})")
    pieces, start, inside = [], 0, False
    while True:
        for found in place.finditer(text, start + size):
            at = found.start()
            c = text[at]
            if ord(c) < 0x10000 and unicodedata.category(c)[0] != "M" and not JAMO[0] <= c <= JAMO[1]:
                break
        else:
            return [*pieces, (text[start:], inside)]
        pieces.append((text[start:at], inside))
        around = rules.normalizer.normalize_str(text[at - 1:at + 1]) if rules.normalizer else text[at - 1:at + 1]
        start, inside = at, not c.isspace() and len(rules.pre_tokenizer.pre_tokenize_str(around)) == 1


def _lists(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))


def _decoded(tokenizer: WordTokenizer, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids, special tokens included (null: null)."""
    rules = tokenizer.tokenizer
    if rules.decoder is not None:
        lists = ids.to_pylist()
        texts = rules.decode_batch([i or [] for i in lists], skip_special_tokens=False)
        return pa.array([None if i is None else t for i, t in zip(lists, texts)], pa.string())
    # Without a decoder the names of the tokens stand side by side.
    names = pc.take(tokenizer.names, ids.flatten())
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pc.if_else(ids.is_valid(), pc.binary_join(pa.ListArray.from_arrays(ends, names), " "), None)


def encode_texts(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 piece: int = PIECE, decoded: bool = False) -> DataFrame:
    """``(key, ids)``: the token ids of every whole text, without special tokens added.

    If ``decoded``, ``text`` follows: what the ids stand for (see :func:`decode_ids`).

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space
    and marks the ends of words.  Special tokens that a text spells out are
    read as such.  A null or empty text has no ids.  Repeated rows and null
    keys are kept, and extra columns ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(content.value)
        for batch in slices(batches):
            found = [_lists(*words.encode(batch.column("text")))]
            # Pieces are decoded once they are joined.
            found += [_decoded(words, found[0])] if decoded and "part" not in batch.schema.names else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found],
                                             [*batch.schema.names[:-1], *("ids", "text")[:len(found)]])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(content.value)
        for batch in slices(batches):
            for own, row, whole in zip(*(batch.column(n).to_pylist() for n in ("key", "row", "text"))):
                found = cut(whole, words, piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own] * len(found), pa.int64()), pa.array([row] * len(found), pa.int64()),
                     pa.array(range(len(found)), pa.int64()), pa.array([i for _, i in found]),
                     pa.array([t for t, _ in found], pa.string())], ["key", "row", "part", "inside", "text"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        ids = joiner(content.value).tree(table.column("ids").to_pylist(), table.column("inside").to_pylist())
        ids = pa.array([ids], pa.list_(pa.int32()))
        text = {"text": _decoded(word_tokenizer(content.value), ids)} if decoded else {}
        return pa.table({"key": table.column("key")[:1], "ids": ids} | text)

    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    long = F.coalesce(F.length("text"), F.lit(0)) > piece
    result = "key long, ids array<int>" + (", text string" if decoded else "")
    short = rows.where(~long).mapInArrow(encode, result)
    parts = (rows.where(long).select("key", F.monotonically_increasing_id().alias("row"), "text")
             .mapInArrow(pieces, "key long, row long, part long, inside boolean, text string")
             .repartition("row", "part"))
    joined = (parts.mapInArrow(encode, "key long, row long, part long, inside boolean, ids array<int>")
              .groupBy("row").applyInArrow(join, result))
    return short.unionByName(joined).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for, special tokens included.

    A tokenizer that keeps no white space gives its tokens' names with a space
    between them.  Null ids stay null; a column of the name ``text`` is replaced."""
    with open(tokenizer, encoding="utf-8") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(content.value)
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(lengths.astype(np.int64)) // DECODED
            for some in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                own = batch.slice(some[0], len(some)) if len(some) else batch
                yield pa.RecordBatch.from_arrays([*own.columns, _decoded(words, own.column(ids))], names)

    rest = encoded.drop(text)
    names = [*rest.columns, text]
    return rest.mapInArrow(decode, StructType([*rest.schema.fields, StructField(text, StringType())]))
