"""Prepares a table of raw documents for training: filter, remove copies, clean, encode.

Every stage takes the documents the one before has kept and returns the same columns; the last returns
token ids. Stages are written as Parquet in the shared checkpoint folder and read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import byte_bpe, decontamination, language, repeats, simhash
from platewise.session import fresh_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_by_row(stage: Stage) -> Stage:
    """Let a stage that tells documents apart by ``doc_id`` decide on every single row.

    Where ids are missing or repeated, the rows are stored once under numbers that follow the order of the
    ids, rows without one last. The stage sees these numbers, and its result has the own ids again.
    """

    @wraps(stage)
    def decide(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if n_rows == n_ids:
            return stage(spark, docs, sf_dir)
        folder = fresh_folder(spark, "numbered")
        ordered = docs.withColumn("own_doc_id", F.col("doc_id")).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        ordered.withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(folder)
        kept = stage(spark, spark.read.parquet(folder), sf_dir)
        return kept.select(*(F.col("own_doc_id" if c == "doc_id" else c).alias(c) for c in docs.columns))

    return decide


@row_by_row
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, or unlike every language learned from the labelled ones, if there are any.

    Null and empty texts have no letter, so they go.
    """
    found = language.identify(docs, language.learn(docs))
    return docs.join(language.rejected(found), "doc_id", "left_anti")


@row_by_row
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other keep the one with the smallest id.

    Null, empty and blank texts are copies of each other.
    """
    found = simhash.near_duplicates(docs)
    return docs.join(found.where("doc_id > component_id"), "doc_id", "left_anti")


@row_by_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus.

    A document that is nothing else stays, empty or blank. Null texts stay null.
    """
    kept = repeats.remove_repeats(docs, carry=[c for c in docs.columns if c != "text"])
    columns = {c: F.col("kept_text") if c == "text" else F.col("carried")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(columns["n_chars"])
    return kept.select(*(value.alias(c) for c, value in columns.items()))


@row_by_row
def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated"), "doc_id", "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every document, packed as little-endian 32-bit integers; none for null and empty texts."""
    return byte_bpe.encode(docs, byte_bpe.Vocabulary.read(byte_bpe.default_vocabulary_path()))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
