"""Corpus jobs over a folder of tables, each taking a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import (
    bpe,
    decontamination,
    line_copies,
    near_duplicates,
    quality_rules,
    ranked_search,
    sharding,
    site_quality,
    substring_copies,
    vector_copies,
    whitening,
)
from creditflow.sources.tables import read_table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the least doc_id of a group is kept."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = near_duplicates.grouped(docs, ["doc_id"])
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines that have an earlier copy in it or in another document."""
    return line_copies.copied_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the benchmark items that it holds."""
    found = decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "items", (F.size("items") > 0).alias("contaminated"))


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and its decoded text."""
    found = bpe.encoded(read_table(spark, data_dir, "documents"), vocabulary())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document in a uniform shuffle with equal row counts."""
    body = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    return sharding.shuffled(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the passages that stand in an earlier document too."""
    return substring_copies.repeated_passages(read_table(spark, data_dir, "documents"))


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is of good quality and toxic, given its words and
    its source; kept if it is good and not toxic."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    found = site_quality.judged(docs, labels, ("quality", "toxic"), F.col("source"), F.concat_ws("/", "source", "lang"))
    return found.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the four leading principal components, with unit variance."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings"), ["vec_id"])


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding; the least vec_id of a group is kept."""
    found = vector_copies.grouped(read_table(spark, data_dir, "embeddings"), ["vec_id"])
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
