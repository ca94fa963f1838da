"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``,
whatever further columns there are and whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idolake.functions.nulls import q
from idolake.llm.language import UNKNOWN, identify_language, train_language
from idolake.llm.mixing import mix, mixed_documents
from idolake.llm.neardup import near_duplicates
from idolake.llm.packing import pack_documents
from idolake.llm.private import find_private, labelled_examples, train_field
from idolake.session import stored
from idolake.sources.tables import table_path

#: Below this mean probability no language stands out.
CLEAR_LANGUAGE = 0.3


def _packed(docs: DataFrame, *alone: str) -> DataFrame:
    """The columns ``alone``, and all others within one named ``document``, so
    that no name of theirs meets one that a stage adds."""
    rest = [F.col(q(c)).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in alone]
    return docs.select(*alone, F.struct(F.lit(0).alias("c"), *rest).alias("document"))


def _unpacked(rows: DataFrame, docs: DataFrame, *alone: str, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from ``rows`` that :func:`_packed` them, some ``changed``."""
    return rows.select(*(changed.get(c, F.col(c) if c in alone else F.col(f"document.c{i}")).alias(c)
                         for i, c in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or without a clear language; name missing languages.

    Null and empty texts have no letters and go.  Whole texts count, however
    long.  Of equally likely languages the first by name counts.  Repeated rows
    and rows without an id are judged like others.  If no document names its
    language there is nothing to judge by, and all stay.  An empty table stays empty."""
    network = train_language(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    rows = _packed(docs, "doc_id", "text").select("doc_id", "text", F.struct("text", "document").alias("document"))
    found = identify_language(rows, network, carry=["document"])
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= CLEAR_LANGUAGE)
    kept = (found.where(clear) if network.languages else found).select(
        "doc_id", "document.text", "document.document", "lang_pred")
    lang = F.coalesce(F.col(f"document.c{docs.columns.index('lang')}"), F.nullif("lang_pred", F.lit(UNKNOWN)))
    return _unpacked(kept, docs, "doc_id", "text", lang=lang)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each id.

    Training suffers from looser copies too, so texts count as near-duplicates
    from a similarity of 0.8.  The smallest id of a group stays.  Of rows with the
    same id, one stays that a hash of the whole row chooses, the same in every
    run.  Null and empty texts are nothing's copies, and rows without an id all
    stay.  An empty table stays empty."""
    others = near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    rows = _packed(docs, "doc_id", "text")
    order = F.xxhash64("text", "document")
    named = (rows.where("doc_id is not null").join(others, "doc_id", "left_anti")
             .withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy(order, "text"))).where("nth = 1"))
    return _unpacked(named.drop("nth").unionByName(rows.where("doc_id is null")), docs, "doc_id", "text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``.

    Null and empty texts stay as they are, as do ids, missing and repeated ones
    alike.  Of spans that overlap, the first is replaced; of those that begin
    together, the first in the order e-mail, IP address, card, phone.  An empty table stays empty."""
    found = find_private(_packed(docs, "doc_id", "text"), train_field(labelled_examples()), carry=["document"], masked=True)
    return _unpacked(found, docs, "doc_id", "text", n_chars=F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights.

    Null and empty texts hold no words and go.  A null source is one of its own.
    Repeated rows are documents of their own, as are rows without an id.  An empty
    table stays empty."""
    # Ids may be missing, so rows are told apart by a number of their own.
    rows = stored(_packed(docs, "doc_id", "text", "source").withColumn("row", F.monotonically_increasing_id()), "rows-to-mix")
    pieces, _, _ = mix(rows, key="row")
    mixed = mixed_documents(rows, pieces, key="row")
    return _unpacked(mixed, docs, "doc_id", "text", "source", n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, a row per piece.

    A null or empty text is its closing id alone; long texts fill several
    sequences.  Repeated rows and rows without an id are documents of their own.
    An empty table gives no pieces."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
