"""One function of ``(spark, root)`` for each job over the tables ``documents``,
``embeddings``, ``labels`` and ``benchmark``: it applies the operator to the whole
table and returns a digest with one row per document, vector, hit, piece or count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .audit import audit_filters
from .bpe import encode_texts
from .language import identify_language, train_language
from .mixing import mix
from .neardup import near_duplicates
from .packing import pack_documents
from .passages import drop_repeats
from .private import KINDS, find_private, labelled_examples, train_field
from .resample import resample
from .ring import shard_rows
from .topk import top_k
from .toxicity import judge_toxicity, train_toxicity
from .vectors import near_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's target."""
    pieces, sizes, targets = mix(_table(spark, root, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    targets = F.broadcast(targets.withColumnRenamed("source", "name"))
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 24 shards whose row counts differ by one at most."""
    documents = _table(spark, root, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners, by integer inner product, of every 50th vector."""
    vectors = _table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors.where(F.col("id") % 50 == 0), vectors).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, root, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one kept."""
    return near_duplicates(_table(spark, root, "documents"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 20 words seen earlier."""
    return drop_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_vectors(_table(spark, root, "embeddings"))


def _fold(parts: int) -> F.Column:
    """Which of ``parts`` equal parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen a fifth of the labels."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    labels = (_table(spark, root, "labels").where("toxic is not null").where(_fold(5) != 0)
              .select(F.col("doc_id").alias("key"), "toxic"))
    model = train_toxicity(documents.withColumnRenamed("doc_id", "key"), labels)
    return judge_toxicity(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model that has not seen a third of them."""
    documents = _table(spark, root, "documents")
    network = train_language(documents.where(_fold(3) != 1).select(F.col("doc_id").alias("key"), "text", "lang"))
    return identify_language(documents, network).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in every document."""
    found = find_private(_table(spark, root, "documents"), train_field(labelled_examples()))
    line = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(line(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = encode_texts(_table(spark, root, "documents"), tokenizer, decoded=True)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          digest(F.col("text")).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source in every order, alone and together."""
    return audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and the tenth drawn by it."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
