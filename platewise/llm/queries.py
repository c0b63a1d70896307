"""The operators applied to the tables of a source folder, one function per result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import byte_bpe, decontamination, language, licenses, neighbours, ppm, repeats, sentencepieces, sharding, simhash, vector_codes
from platewise.llm.text import BLANKS

SHARDS = 40


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable number from 0 for each document, by which some are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_letters")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the words it keeps."""
    found = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), BLANKS, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = _table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items found in every document."""
    found = decontamination.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return licenses.license_scan(_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = byte_bpe.Vocabulary.read(byte_bpe.default_vocabulary_path())
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, source_dir, "documents"), vocabulary), vocabulary)
    n_tokens = F.expr("octet_length(ids) div 4").cast("long")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and its slot there, the shards being of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability under a model learned from nine tenths of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    found = ppm.score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = sentencepieces.PieceModel.read(sentencepieces.default_model_path())
    coded = sentencepieces.decode(sentencepieces.encode(_table(spark, source_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with the error it makes, alone and summed over its label."""
    table = _table(spark, source_dir, "embeddings")
    codes, books = vector_codes.compress(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labelled = codes.join(table.select(F.col("vec_id").alias("id"), "label"), "id")
    by_label = labelled.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    found = labelled.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
