"""From raw documents to encoded training text, in five stages.

``run(spark, folder)`` reads ``documents`` from a folder of Parquet tables and applies
``STAGES`` in order. A stage is a function of the session, the documents that the
stage before it kept, and the folder. Each result is stored below the session's
shared folder and read back, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rawlens.llm import jobs, line_dedup, mixing, ngram_join, pieces, quality
from rawlens.session import fresh_dir
from rawlens.sources.parquet import read_named


def keep_sound_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the text rules or are outliers of their language and source."""
    return quality.keep_sound(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line once in the corpus; documents that consist of repeats only go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    whole = cleaned.where((F.size("removed") == 0) | (F.length(F.trim("text")) > 0))
    return whole.select(*[
        F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_first_of_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks."""
    return mixing.mix_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into piece ids, the input of a language model."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))


STAGES = [
    ("quality rules", keep_sound_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder`` and return the last one's result."""
    docs = read_named(spark, folder, "documents")
    for _, stage in STAGES:
        stored = fresh_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
