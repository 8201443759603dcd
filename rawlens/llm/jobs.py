"""Named jobs over a folder of corpus tables: ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rawlens.llm import context_tree, line_dedup, mixing, ngram_join, quality, sharding, vantage_trees
from rawlens.llm.personal_data import find_personal_data
from rawlens.llm.pieces import encode_documents
from rawlens.llm.text import word_count
from rawlens.llm.toxicity import fit_classifier, labelled_texts, score_toxicity
from rawlens.llm.word_frequencies import frequency_scores
from rawlens.sources.parquet import read_named

SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
#: The kinds of personal data that are counted and go into the digest.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1, 2 in turn."""
    sizes = read_named(spark, folder, "documents").select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return mixing.choose_copies(sizes).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is fit for training."""
    return quality.assess(read_named(spark, folder, "documents"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is added."""
    placed = sharding.assign_shards(read_named(spark, folder, "documents"), sharding.standard_tree(SHARDS),
                                    sharding.standard_tree(SHARDS + 1))
    return placed.withColumn("law", F.lit("key")).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to and its number of near copies."""
    return ngram_join.similar_documents(read_named(spark, folder, "documents")).drop("mark").withColumnRenamed("id", "doc_id")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand, exactly or nearly, elsewhere."""
    cleaned = line_dedup.remove_repeated_lines(read_named(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "text", F.col("removed").alias("removed_lines"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, and a digest of the four plain kinds."""
    found = find_personal_data(read_named(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS],
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_named(spark, folder, "embeddings")
    return vantage_trees.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text under a context tree and under word frequencies.

    Both learn from four fifths of the documents, chosen by a checksum of the id.
    Documents without an id are among these. Each row is scored for itself, also
    where ids repeat.
    """
    docs = read_named(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    training = docs.where(~held_out).select("text")
    # Id and text name a row; an id alone may repeat or be missing. Names go along with every rare word, so they are short.
    mark = F.conv(F.shiftrightunsigned(F.xxhash64("text"), 16).cast("string"), 10, 36)
    named = docs.select(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("/"), mark).alias("id"), "text")
    scored = context_tree.score_texts(named, context_tree.count_contexts(training), "id")
    doc_id = F.nullif(F.split_part("id", F.lit("/"), F.lit(1)), F.lit("")).cast(docs.schema["doc_id"].dataType)
    return (scored.join(frequency_scores(named, training), "id").withColumn("doc_id", doc_id)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                    "score", "n_bytes", "bits_per_byte"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of the model that the environment variable ``TOKENIZER_DIR`` locates."""
    return encode_documents(read_named(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from a sample of three quarters of the labelled ones.

    A checksum of the id tells which documents are held out. Those without an id are not.
    """
    docs = read_named(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_named(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    classifier = fit_classifier(labelled_texts(docs.withColumnRenamed("doc_id", "id"), labels))
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
