"""Borrower names and loan contracts.

The name lookup is one row per borrower; approvals are many rows per
borrower and may be heavily skewed towards a few. Joins between them are
left to the optimizer: adaptive execution broadcasts the lookup when its
measured size allows and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.text import contract_file_name, contract_text, normalize_nfc, normalize_nfkd
from creditflow.operators.analytics import order_key
from creditflow.policy import DEFAULT_TEMPLATE, ContractTemplate


def names_last_wins(names: DataFrame) -> DataFrame:
    """One row per borrower id: the name on its last line by (source_file,
    line_no), kept as it is even when NULL, and the number of lines."""
    return (names.where(F.col("borrower_id").isNotNull()).groupBy("borrower_id")
            .agg(F.max_by(F.struct("full_name"), F.struct("source_file", "line_no"))
                 .alias("w"), F.count(F.lit(1)).alias("lines"))
            .select("borrower_id", F.col("w.full_name").alias("full_name"), "lines"))


def join_names(approved: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every approved record with the borrower's name; ``has_name`` tells a
    missing lookup line from a NULL name."""
    lk = lookup.select(F.col("borrower_id").alias("ID"), "full_name", F.lit(True).alias("_hit"))
    return (approved.join(lk, "ID", "left")
            .withColumn("has_name", F.coalesce("_hit", F.lit(False))).drop("_hit"))


def latest_approval(approved: DataFrame) -> DataFrame:
    """Per borrower the approved record with the greatest (proc_time,
    partition, offset)."""
    w = F.max_by(F.struct("proc_time", "partition", "offset", "credit_class", "offered_rate"),
                 order_key())
    return (approved.groupBy("ID").agg(w.alias("w"))
            .select("ID", "w.proc_time", "w.partition", "w.offset", "w.credit_class",
                    "w.offered_rate"))


def contract_rejects(latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Winning approvals whose borrower has no line in the name lookup."""
    return (latest.join(lookup.select(F.col("borrower_id").alias("ID")), "ID", "left_anti")
            .select("ID", "proc_time", "partition", "offset", F.lit("no_name").alias("reason")))


def contracts(latest: DataFrame, lookup: DataFrame,
              template: ContractTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One contract row per winning approval with a lookup line: name, rate,
    file name and NFKD contract text. Names are normalised once per
    borrower, on the lookup side."""
    lk = lookup.select(F.col("borrower_id").alias("ID"), "full_name",
                       normalize_nfkd(F.col("full_name")).alias("_nfkd"))
    return (latest.join(lk, "ID")
            .select("ID", "full_name", "offered_rate",
                    contract_file_name(F.col("ID"), template).alias("file_name"),
                    contract_text(F.col("_nfkd"), F.col("offered_rate"), template)
                    .alias("contract_text")))


def name_lookup_report(names: DataFrame) -> DataFrame:
    """Per lookup file: missing ids and names, repeated ids, ids with changed
    names, names not in NFC form, and padded names."""
    per_id = (names.where(F.col("borrower_id").isNotNull())
              .groupBy("source_file", "borrower_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   (F.countDistinct("full_name")
                    + F.max(F.col("full_name").isNull().cast("int"))).alias("names")))
    ids = per_id.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_ids"),
        F.count(F.when(F.col("names") >= 2, 1)).alias("changed_names"))
    name = F.col("full_name")
    lines = names.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("borrower_id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(name.isNull(), 1)).alias("null_names"),
        F.count(F.when(name != normalize_nfc(name), 1)).alias("non_nfc"),
        F.count(F.when(name.rlike("^ | $|  "), 1)).alias("padded"))
    return (lines.join(ids, "source_file", "left")
            .select("source_file", "lines", "null_ids", "null_names",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("distinct_ids", "repeated_ids", "changed_names")],
                    "non_nfc", "padded"))
