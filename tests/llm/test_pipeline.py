"""Stages from raw documents to training sequences, on small made-up rows."""

import random

from corpus_pipeline import STAGES, keep_one_of_near_duplicates


def test_near_duplicates_from_four_fifths(spark):
    """Of 200 words the last 19 differ (0.82 of all shingles shared), or the last 30 (0.73)."""
    words = [f"w{i}" for i in range(200)]
    texts = [words, words[:-19] + [f"x{i}" for i in range(19)], words[:-30] + [f"y{i}" for i in range(30)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_rows_without_id_pass_all_stages(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(None if i in (3, 7) else i, text(), "en", "web", 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in STAGES:
        docs = stage(spark, docs, "")
        if name == "mixing":
            assert sorted(r.text for r in docs.where("doc_id is null").collect()) == sorted([rows[3][1], rows[7][1]])
    assert docs.where("doc_id is null").count() >= 2


def test_odd_tables_pass_all_stages(spark):
    """Made-up columns named like those that stages add, repeated ids, missing values, and no rows at all."""
    rng = random.Random(7)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    names = ["score", "lang_pred", "spans", "plain", "row", "document", "nth", "kept", "a b.c"]
    rows = [(i // 2 if i < 6 else i, None if i == 9 else "" if i == 10 else text(), None if i == 3 else "en", None, None, *names)
            for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{n}` string" for n in names))
    for table, expected in ((docs, True), (docs.where("false"), False)):
        columns = table.columns
        for name, stage in STAGES:
            table = stage(spark, table, "")
            if name != "packing":
                assert table.columns == columns
                assert all(tuple(r[-len(names):]) == tuple(names) for r in table.collect())
            if name == "near-duplicates":
                ids = [r.doc_id for r in table.collect()]
                assert len(ids) == len(set(ids)) and set(ids) == ({0, 1, 2, 6, 7, 8, 11} if expected else set())
        assert (table.count() > 0) == expected
