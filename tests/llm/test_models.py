"""Packing round trips, personal data, and held-out accuracy of small models."""

import os
import random
import re
import time

import numpy as np
import pytest

from idolake.llm.language import identify_language, train_language
from idolake.llm.packing import pack_documents
from idolake.llm.private import apart, find_private, labelled_examples, mask, train_field
from idolake.llm.toxicity import judge_toxicity, passages, train_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    # Made-up texts with odd characters, marks and spacing.
    texts = [None, "", "It's  a TEST, isn't it.", "É́ ß İstanbul 12.5 <|endoftext|>", "word " * 5000, "a. b, c.,"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_personal_data(spark):
    # All invented.
    texts = ["mail bo.12@mail.example.com now", "at 10.0.300.1 or 10.0.30.1.", "call +1 (246) 555-8210 or (246) 555-8211 x",
             "card 4242424242424242 not 4242424242424241", None, "", "1" * 50_000]
    found = find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                         train_field(labelled_examples())).collect()
    plain = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.plain] for r in found}
    assert plain == {0: [("email", "bo.12@mail.example.com")], 1: [("ip", "10.0.30.1")],
                     2: [("phone", "+1 (246) 555-8210")], 3: [("card", "4242424242424242")], 4: [], 5: [], 6: []}
    more = next(r for r in found if r.doc_id == 2)
    assert [texts[2][s.start:s.end] for s in more.spans] == ["+1 (246) 555-8210", "(246) 555-8211"]


def test_passages_are_maximal():
    assert passages(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def passages_by_hand(scores):
    """Of all ranges the best and shortest, then the same on either side of it."""
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0,))
    if best[0] <= 0:
        return []
    total, _, _, a, b = best
    return [*passages_by_hand(scores[:a]), (a, b, total),
            *((x + b, y + b, s) for x, y, s in passages_by_hand(scores[b:]))]


def test_passages_equal_an_exhaustive_search():
    rng = np.random.RandomState(3)
    for _ in range(150):
        scores = rng.permutation(2.0 ** np.arange(12)) * rng.choice([-1, 1], 12)
        assert passages(scores) == passages_by_hand(scores.tolist())


def test_a_million_words_take_seconds():
    started = time.monotonic()
    assert len(passages(np.where(np.arange(1_000_000) % 2, -2.0, 1.0))) == 500_000
    text = " ".join(f"a{i}@mail.example.com" for i in range(100_000))
    spans = [(m.start(), m.end(), "email") for m in re.finditer(r"\S+", text)]
    assert apart(spans, spans) == [] and mask(text, spans) == " ".join(["<email>"] * 100_000)
    assert time.monotonic() - started < 20


def test_toxic_terms_inside_words_count(spark):
    """The invented insult 'grunzel' stands in compounds, after slashes and in unspaced text, '毒虫' in Chinese."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["ka", "to", "mi", "ru"], k=3))
    hide = [lambda: word() + "grunzel" + word(), lambda: f"{word()}/grunzel", lambda: "天地" + "毒虫" + "人山"]
    rows = [(i, " ".join([word() for _ in range(30)] + ([rng.choice(hide)() for _ in range(3)] if i % 5 == 0 else ["天地人山"])),
             int(i % 5 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "key long, text string, toxic int")
    model = train_toxicity(docs.select("key", "text"), docs.select("key", "toxic"))
    unseen = [(0, "x" * 500 + "grunzel" + "y" * 500), (1, "水火" * 50 + "毒虫" + "木金" * 50), (2, "x" * 1000), (3, "水火木金" * 50)]
    found = judge_toxicity(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.score >= 0.5 for r in found} == {0: True, 1: True, 2: False, 3: False}
    assert judge_toxicity(docs.where("false"), model, key="key").count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    # Invented words stand for insults and for three languages.
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "é", "oi"]}
    rows = []
    for i in range(900):
        lang, toxic = rng.choice(list(syllables)), i % 6 == 0
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(40)]
        for _ in range(4 * toxic):
            words.insert(rng.randrange(40), "grunzel" + rng.choice(["", "t", "ing"]))
        rows.append((i, " ".join(words), lang, int(toxic)))
    return spark.createDataFrame(rows, "key long, text string, lang string, toxic int")


def test_models_on_held_out_rows(spark, labelled):
    train, test = labelled.where("key % 4 != 0"), labelled.where("key % 4 = 0")
    languages = identify_language(test, train_language(train), key="key", carry=["lang"])
    assert languages.where("lang = lang_pred").count() >= 0.98 * test.count()
    judged = judge_toxicity(test, train_toxicity(train.select("key", "text"), train.select("key", "toxic")), key="key").join(test, "key")
    assert judged.where("(score >= 0.5) = (toxic = 1)").count() >= 0.98 * test.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... 7")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_language(odd, train_language(train)).collect()} == {"und"}
    assert judge_toxicity(odd, train_toxicity(train.select("key", "text"), train.select("key", "toxic"))).where("score < 0.5").count() == 3


def test_languages_without_spaces(spark):
    """Invented texts that begin alike and differ only after their first 24 bytes."""
    rng = random.Random(8)
    rows = [(i, "m" * 24 + "".join(rng.choices(("abcde", "vwxyz")[i % 2], k=300)), ("one", "two")[i % 2])
            for i in range(60)]
    docs = spark.createDataFrame(rows, "key long, text string, lang string")
    found = identify_language(docs, train_language(docs), key="key").collect()
    assert {r.key: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}
