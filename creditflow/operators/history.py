"""Stored decisions: the Parquet decision log and the SQL decision table."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.encodings import unpack_decision_array, unpack_decision_string
from creditflow.functions.timefmt import format_utc_seconds, parse_utc_seconds, utc_day
from creditflow.operators.decision import decision_array, leaf_class, score
from creditflow.policy import DEFAULT_POLICY, CreditPolicy

LOG_COLUMNS = ["proc_time", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card",
               "Interest_Rate", "Decision"]
ENTRY_COLUMNS = ["entry_id", "proc_time", "ID", "Outstanding_Debt", "Credit_Mix",
                 "Num_Credit_Card", "Interest_Rate", "Decision"]


def unpack_log(log: DataFrame) -> DataFrame:
    u = unpack_decision_array(F.col("Decision"))
    return log.select("*", *[c.alias(n) for n, c in u.items()])


def unpack_entries(entries: DataFrame) -> DataFrame:
    u = unpack_decision_string(F.col("Decision"))
    return entries.select("*", *[c.alias(n) for n, c in u.items()])


def history_in_order(entries: DataFrame) -> DataFrame:
    return entries.select(*ENTRY_COLUMNS).orderBy("proc_time", "entry_id")


def preview(entries: DataFrame, n: int = 20) -> DataFrame:
    return history_in_order(entries).limit(n)


def count_sample(entries: DataFrame) -> DataFrame:
    """One sample: the time of counting (to the second) and the row count."""
    return entries.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.date_trunc("second", F.current_timestamp()).alias("counted_at"), "row_count")


def decisions_by_day(entries: DataFrame) -> DataFrame:
    return (unpack_entries(entries)
            .groupBy(utc_day(F.col("proc_time")).alias("day"), "credit_class")
            .agg(F.count(F.lit(1)).alias("decisions"), F.countDistinct("ID").alias("borrowers")))


def timestamp_text(entries: DataFrame) -> DataFrame:
    text = format_utc_seconds(F.col("proc_time"))
    return entries.select("entry_id", text.alias("time_text"),
                          parse_utc_seconds(text).alias("parsed_back"))


def table_duplicates(entries: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``entry_id``: the id to keep
    (smallest) and the ids to delete."""
    cols = [c for c in ENTRY_COLUMNS if c != "entry_id"]
    g = (entries.groupBy(*cols)
         .agg(F.min("entry_id").alias("kept_entry_id"), F.count(F.lit(1)).alias("copies"),
              F.sort_array(F.collect_list("entry_id")).alias("ids"))
         .where(F.col("copies") >= 2))
    return g.select("kept_entry_id", F.slice("ids", 2, F.size("ids")).alias("duplicate_ids"),
                    "copies")


def duplicate_entry_ids(entries: DataFrame) -> DataFrame:
    """The entry ids a repair deletes, one per row (no per-group list)."""
    cols = [c for c in ENTRY_COLUMNS if c != "entry_id"]
    keep = entries.groupBy(*cols).agg(F.min("entry_id").alias("entry_id"))
    return entries.select("entry_id").join(keep.select("entry_id"), "entry_id", "left_anti")


def log_dedup(log: DataFrame) -> DataFrame:
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def union_logs(log: DataFrame, entries: DataFrame) -> DataFrame:
    cols = ["source", "entry_id", "log_file", "proc_time", "ID", "Outstanding_Debt",
            "Credit_Mix", "Num_Credit_Card", "Interest_Rate", "credit_class", "offered_rate",
            "reason"]
    a = unpack_log(log).select(
        F.lit("parquet").alias("source"), F.lit(None).cast("bigint").alias("entry_id"),
        "log_file", "proc_time", "ID", F.col("Outstanding_Debt").cast("double").alias("Outstanding_Debt"),
        "Credit_Mix", "Num_Credit_Card", F.col("Interest_Rate").cast("double").alias("Interest_Rate"),
        "credit_class", "offered_rate", "reason")
    b = unpack_entries(entries).select(
        F.lit("sql").alias("source"), "entry_id", F.lit(None).cast("string").alias("log_file"),
        "proc_time", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card",
        "Interest_Rate", "credit_class", "offered_rate", "reason")
    return a.unionByName(b).select(*cols)


def rescore_log(log: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Log rows with ``current``, the decision the policy gives today."""
    return score(log.withColumnRenamed("Decision", "stored"), policy).withColumn(
        "current", decision_array(policy))


def audit(log: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    r = rescore_log(log, policy)
    s0, s1 = F.get(F.col("stored"), 0), F.get(F.col("stored"), 1)
    c0, c1 = F.get(F.col("current"), 0), F.get(F.col("current"), 1)
    mismatch = (F.when(F.col("current").isNull(), "unscorable")
                .when(~s0.eqNullSafe(c0), "class")
                .when(c0.isin("Good", "Standard") & ~s1.eqNullSafe(c1), "rate")
                .when((c0 == "Poor") & ~s1.eqNullSafe(c1), "reason")
                .when(~F.col("stored").eqNullSafe(F.col("current")), "class"))
    return (r.withColumn("mismatch", mismatch).where(F.col("mismatch").isNotNull())
            .select("proc_time", "ID", "log_file", "stored", "current", "mismatch"))


def confusion(log: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    r = rescore_log(log, policy)
    counts = r.groupBy(F.get(F.col("stored"), 0).alias("stored_class"),
                       F.coalesce(leaf_class(F.col("leaf")), F.lit("REJECT")).alias("current_class")
                       ).agg(F.count(F.lit(1)).alias("rows"))
    # The grouped result has one row per class pair: the total comes from
    # it, not from a second scan of the log.
    from pyspark.sql import Window
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def monitor_counts(table: Callable[[], DataFrame], every_seconds: float = 5.0,
                   samples: int | None = None, emit: Callable[[str], None] = print) -> list[tuple]:
    """Sample a table's row count every ``every_seconds`` until ``samples``
    have been taken (forever when None), printing each as
    'yyyy-MM-dd HH:mm:ss  <count>'. Each sample is one distributed count;
    only the single result row reaches the driver."""
    taken = []
    while samples is None or len(taken) < samples:
        started = time.monotonic()
        row = count_sample(table()).select(
            format_utc_seconds(F.col("counted_at")).alias("t"), "row_count").first()
        taken.append((row["t"], row["row_count"]))
        emit(f"{row['t']}  {row['row_count']}")
        if samples is not None and len(taken) >= samples:
            break
        time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))
    return taken


def drift_by_day(log: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per UTC day and stored class of the decision log: stored decisions,
    how many today's tree would decide differently (a different array,
    unscorable included), and that share."""
    r = rescore_log(log, policy)
    differs = ~F.col("stored").eqNullSafe(F.col("current"))
    return (r.groupBy(utc_day(F.col("proc_time")).alias("day"),
                      F.get(F.col("stored"), 0).alias("stored_class"))
            .agg(F.count(F.lit(1)).alias("decisions"), F.count(F.when(differs, 1)).alias("changed"))
            .withColumn("changed_share", F.col("changed") / F.col("decisions")))
