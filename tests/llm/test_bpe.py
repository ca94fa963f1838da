"""Encoding long texts piece by piece equals encoding them at once."""

import os
import random

import pytest
from tokenizers import Tokenizer

from idolake.llm.bpe import Joiner, cut, decode_ids, encode_texts
from idolake.llm.tokens import word_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CONTENT = open(TOKENIZER, encoding="utf-8").read()
PLAIN = Tokenizer.from_str(CONTENT)


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def odd_texts():
    """Made-up texts without white space, with marks, digits, apostrophes and special tokens."""
    rng = random.Random(5)
    yield from ["", None, " \n ", "a", "Word, word.", "x" * 5000, "-" * 3000 + "'s" * 500, "1234567890" * 300,
                "'s't're" * 400, "<|endoftext|>" * 200, "<|ENDOFTEXT|>a,<|endoftext|>B.", "É́ ßİ" * 300,
                "가각" * 700, "각" * 700, "é" * 999, "word " * 2000]
    for letters in ("abcdefghinst", "abé中文字かな가", "the ing and", "a1-b,.'", "ab\n\t c,."):
        for _ in range(6):
            yield "".join(rng.choices(letters, k=rng.randint(50, 4000)))
    yield "".join(rng.choices(["the", "ing", "station", "over", "Under"], k=3000))


def test_joined_halves_equal_the_whole():
    joined = Joiner(CONTENT)
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices(["a", "s", "th", "ing", "er", "x", "aa"], k=rng.randint(2, 60)))
        at = rng.randrange(1, len(text))
        assert joined.join(plain_ids(text[:at]), plain_ids(text[at:])) == plain_ids(text)


@pytest.mark.parametrize("size", [1, 7, 100, 1000])
def test_trees_of_pieces_equal_the_whole(size):
    joined, words = Joiner(CONTENT), word_tokenizer(CONTENT)
    for text in filter(None, odd_texts()):
        pieces = cut(text[:600] if size < 100 else text, words, size)
        whole = "".join(t for t, _ in pieces)
        assert text.startswith(whole)
        assert joined.tree([plain_ids(t) for t, _ in pieces], [i for _, i in pieces]) == plain_ids(whole)


def test_texts_round_trip(spark):
    texts = list(odd_texts())
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id " * 300, "", ""), (0, "again", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row string")
    got = decode_ids(encode_texts(docs, TOKENIZER, piece=500), TOKENIZER).collect()
    expected = [(r[0], plain_ids(r[1]), PLAIN.decode(plain_ids(r[1]), skip_special_tokens=False)) for r in rows]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r.doc_id, r.ids, r.text) for r in got], key=order) == sorted(expected, key=order)
    both = encode_texts(docs, TOKENIZER, piece=500, decoded=True).collect()
    assert sorted([tuple(r) for r in both], key=order) == sorted(expected, key=order)
    assert encode_texts(docs.where("false"), TOKENIZER).count() == 0


def test_decoding_with_a_decoder_and_missing_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["Hello  there,\n wörld", "", "<|endoftext|>x"]
    rows = [(i, plain.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)] + [(3, None)]
    got = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), path).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(texts)) | {3: None}
