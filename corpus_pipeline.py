"""From raw documents to token ids, in five stages.

Each stage takes a session, the documents left so far and the folder of tables,
and returns the documents that remain, with the same columns; the last one
returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.llm import bpe, decontamination, line_copies, near_duplicates, quality_rules
from creditflow.llm.jobs import vocabulary
from creditflow.llm.staging import written
from creditflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without their repeated lines, which are looked for in all documents.
    Near copies are found first, while their texts are whole, and left out at the end: what
    remains of them are fragments. No line that stays is given up for one of theirs. The
    next stage finds the documents that differed in shared lines only."""
    used: list[DataFrame] = []
    marked = near_duplicates.marked(docs, "near_copy", used)
    return line_copies.without_copied_lines(marked, last="near_copy", used=used).where("not near_copy").drop("near_copy")


def copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.without_copies(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and decoded text of each document."""
    return bpe.token_lists(bpe.encoded(docs, vocabulary()))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicates", copies),
          ("benchmark decontamination", benchmarks), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
