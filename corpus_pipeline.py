"""The corpus pipeline: from raw documents to token ids for training.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written as Parquet and read again as the next stage's ``docs``; all stages
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import language_id, line_dedup, mixing, sentence_pieces, shingle_join
from shoptrail.session import scratch_path, shuffles_dropped


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages."""
    return language_id.keep_known_languages(docs)


def first_runs(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete long runs of lines that an earlier document holds."""
    return line_dedup.without_repeated_runs(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.emit_copies(mixing.mix(docs))


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document as piece ids."""
    return sentence_pieces.encode_documents(docs)


STAGES = [
    ("known_languages", known_languages),
    ("first_runs", first_runs),
    ("one_of_each_group", one_of_each_group),
    ("source_mix", source_mix),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the written result of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with shuffles_dropped(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
