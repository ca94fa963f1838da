"""Token ids of whole texts, encoding each distinct word once per worker.

For tokenizers that drop white space between words, the ids of a text are the
ids of its words end to end.  A worker keeps the ids of the words it has met
in a compact table that serves all its tasks, so the tokenizer itself sees
mostly new words.  Words are found by a hash and compared byte by byte.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import FIRST_BYTES, LOWER, eight_bytes, mix, words

KEPT_WORDS = 1_500_000
LONGEST_KEPT = 64
JOINED = 1000

def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 3 * len(array) // 2) - len(array), array.dtype)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the ranges ``starts`` .. ``starts + lengths``, range by range."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTable:
    """Numbers distinct words of up to 64 bytes in the order they are added."""

    def __init__(self) -> None:
        self.count, self.used = 0, 0
        self.slots = np.full(1 << 16, -1, np.int32)
        self.hashes, self.start = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int64)
        self.length, self.data = np.zeros(1 << 12, np.int32), np.zeros(1 << 16, np.uint8)

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word, or -1 where it is new; and the words' hashes.

        ``data`` ends with eight spare bytes."""
        here = eight_bytes(data)
        parts, at, hashes = [], np.arange(len(start)), mix(length.astype(np.uint64))
        for done in range(0, LONGEST_KEPT, 8):
            at = at[length[at] > done] if done else at
            if not len(at):
                break
            part = here[start[at] + done] & FIRST_BYTES[np.minimum(length[at] - done, 8)]
            hashes[at] = mix(hashes[at] ^ part) + np.uint64(done)
            parts.append((at, part))
        found = self.probe(hashes)
        kept = eight_bytes(self.data)
        for done, (at, part) in enumerate(parts):
            known = found[at]
            same = (kept[self.start[known] + 8 * done] & FIRST_BYTES[np.minimum(length[at] - 8 * done, 8)]) == part
            same &= self.length[known] == length[at]
            found[at[~same]] = -1
        return found, hashes

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """The entry with each hash, or -1."""
        last = np.uint64(len(self.slots) - 1)
        place = (hashes & last).astype(np.int64)
        found = self.slots[place]
        open_ = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        while len(open_):
            place[open_] = (place[open_] + 1) & int(last)
            found[open_] = self.slots[place[open_]]
            open_ = open_[(found[open_] >= 0) & (self.hashes[found[open_]] != hashes[open_])]
        return found

    def add(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: np.ndarray) -> None:
        """Add distinct new words with distinct hashes."""
        first, self.count = self.count, self.count + len(start)
        self.hashes, self.start, self.length = (
            _grown(x, self.count) for x in (self.hashes, self.start, self.length))
        ends = self.used + np.cumsum(length)
        self.data = _grown(self.data, int(ends[-1]) + LONGEST_KEPT + 8)
        self.data[self.used:ends[-1]] = data[spread(start, length)]
        self.hashes[first:self.count], self.length[first:self.count] = hashes, length
        self.start[first:self.count] = ends - length
        self.used = int(ends[-1])
        if 2 * self.count > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1, np.int32)
            first = 0
        new = np.arange(first, self.count, dtype=np.int32)
        place = (self.hashes[new] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        while len(new):
            free = self.slots[place] < 0
            self.slots[place[free]] = new[free]
            left = self.slots[place] != new
            new, place = new[left], (place[left] + 1) & (len(self.slots) - 1)


class WordTokenizer:
    """Ids of texts by a tokenizer file's content."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(content)
        suffix = rules["model"].get("end_of_word_suffix")
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.closes[[i for t, i in rules["model"]["vocab"].items() if t.endswith(suffix)]] = True
        self.names = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(len(self.closes))])
        self.special = [t["content"].lower().encode() for t in rules["added_tokens"]]
        self.lowers = '"Lowercase"' in json.dumps(rules["normalizer"])
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.cuts = all(ids("a" + mark) == ids("a") + ids(mark) for mark in ".,")
        self._clear()

    def _clear(self) -> None:
        self.table = WordTable()
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.start, self.length = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int32)

    def encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words, and where each word's ids start and how many they are.

        Words of letters alone have one part each, so many go through the tokenizer
        at a time and the ends of parts tell them apart again.  A batch with more
        parts than words is encoded word by word, like all other words."""
        start, length = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        found, used = [], 0
        plain = np.array([w.isalpha() for w in new], bool) & self.closes.any()
        rest, own = np.flatnonzero(~plain).tolist(), np.flatnonzero(plain)
        for a in range(0, len(own), JOINED):
            at = own[a:a + JOINED]
            text = " ".join([new[i] for i in at])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(at):
                rest += at.tolist()
                continue
            length[at] = np.diff(ends, prepend=0)
            start[at] = used + ends - length[at]
            found.append(ids)
            used += len(ids)
        for a in range(0, len(rest), JOINED):
            at = rest[a:a + JOINED]
            for i, one in zip(at, self.tokenizer.encode_batch_fast([new[i] for i in at], add_special_tokens=False)):
                found.append(np.array(one.ids, np.uint32))
                start[i], length[i] = used, len(one)
                used += len(one)
        return np.concatenate(found), start, length

    def _words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, first and end byte of each word, and the first word of each text.
        Where it makes no difference to the ids, words come in small letters and
        without their closing mark, which is a word of its own."""
        w = words(column)
        data, start, end, first = np.concatenate([w.data, np.zeros(8, np.uint8)]), w.start, w.end, w.first
        small = LOWER[data]
        raw = small.tobytes()
        if self.lowers and not any(t in raw for t in self.special):
            data = small
        if self.cuts and len(start):
            letter = (small >= ord("a")) & (small <= ord("z"))
            marked = ((data[end - 1] == ord(".")) | (data[end - 1] == ord(","))) & letter[end - 2] & (end - start > 1)
            at = np.flatnonzero(marked)
            first = first + np.concatenate([[0], np.cumsum(marked)])[first]
            start, end = np.insert(start, at + 1, end[at] - 1), np.insert(end - marked, at + 1, end[at])
        return data, start, end, first

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of each text's ids (null: none)."""
        if self.table.count > KEPT_WORDS:
            self._clear()
        data, begin, end, first_word = self._words(column)
        raw, sizes = data.tobytes(), end - begin
        texts = lambda at: [raw[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())]
        short = np.flatnonzero(sizes <= LONGEST_KEPT)
        at = np.full(len(sizes), -1, np.int64)
        at[short], hashes = self.table.find(data, begin[short], sizes[short])
        new = at[short] < 0
        if new.any():
            once, first = np.unique(hashes[new], return_index=True)
            # A hash that another word already has cannot be added; such words stay new.
            free = self.table.probe(once) < 0
            once, first = once[free], short[new][first[free]]
            if len(once):
                ids, start, length = self.encode_words(texts(first))
                self.table.add(data, begin[first], sizes[first], once)
                self.ids = _grown(self.ids, self.used + len(ids))
                self.ids[self.used:self.used + len(ids)] = ids
                self.start, self.length = (_grown(x, self.table.count) for x in (self.start, self.length))
                added = slice(self.table.count - len(once), self.table.count)
                self.start[added], self.length[added] = self.used + start, length
                self.used += len(ids)
            again = short[new]
            at[again] = self.table.find(data, begin[again], sizes[again])[0]
        ids, start, length = self.ids, self.start[at], self.length[at].astype(np.int64)
        alone = np.flatnonzero(at < 0)
        if len(alone):
            more, start[alone], length[alone] = self.encode_words(texts(alone))
            start[alone] += self.used
            ids = np.concatenate([self.ids[:self.used], more])
        ends = np.concatenate([[0], np.cumsum(length)])[first_word]
        return ids[spread(start, length)], np.diff(ends)


@lru_cache(maxsize=1)
def word_tokenizer(content: str) -> WordTokenizer:
    """One tokenizer, and the words it has met, for all tasks of a worker."""
    return WordTokenizer(content)
