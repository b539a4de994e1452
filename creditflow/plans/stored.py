"""Batch jobs over stored decisions (``decision_log``, ``decision_entries``),
names (``borrower_names``) and rate policies (``rate_policies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.encodings import decision_comma_space
from creditflow.functions.text import contract_file_name as _file_name
from creditflow.functions.text import normalize_nfkd as _nfkd
from creditflow.functions.text import rate_percent as _percent
from creditflow.operators import contracts as ct
from creditflow.operators import history as hist
from creditflow.operators.decision import filter_approved as _approved
from creditflow.operators.loan_book import in_force_by_day
from creditflow.operators.policy import policy_at, rate_for_class
from creditflow.operators.stability import stability_by_month
from creditflow.plans.topic import filter_approved, messages_table, scored_decisions, scored_records
from creditflow.sources.tables import read_table


def _log(spark, data_dir):
    return read_table(spark, data_dir, "decision_log")


def _entries(spark, data_dir):
    return read_table(spark, data_dir, "decision_entries")


def _names(spark, data_dir):
    return read_table(spark, data_dir, "borrower_names")


def _policies(spark, data_dir):
    return read_table(spark, data_dir, "rate_policies")


# --- names and contracts -------------------------------------------------

def names_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name lookup: the last line of each borrower id wins."""
    return ct.names_last_wins(_names(spark, data_dir))


def normalize_nfkd(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFKD form of every name line."""
    return _names(spark, data_dir).select("source_file", "line_no", "full_name",
                                          _nfkd(F.col("full_name")).alias("nfkd_name"))


def name_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the name lookup file."""
    return ct.name_lookup_report(_names(spark, data_dir))


def join_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved records with the borrower's name, misses flagged."""
    return ct.join_names(filter_approved(spark, data_dir), names_last_wins(spark, data_dir)).select(
        "partition", "offset", "ID", "full_name", "has_name")


def latest_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval deciding each borrower's contract: the latest one."""
    return ct.latest_approval(filter_approved(spark, data_dir))


def contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning approvals whose borrower has no name line."""
    return ct.contract_rejects(latest_contract(spark, data_dir), names_last_wins(spark, data_dir))


def contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract rows: ID, name, rate, file name and text."""
    return ct.contracts(latest_contract(spark, data_dir), names_last_wins(spark, data_dir))


def contract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NFKD contract text of each borrower with a winning approval."""
    return contract_rows(spark, data_dir).select("ID", "contract_text")


def contract_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe contract path for each approved borrower id."""
    ids = filter_approved(spark, data_dir).select("ID").distinct()
    return ids.select("ID", _file_name(F.col("ID")).alias("file_name"))


def rate_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's rates as contract percentage text."""
    return _policies(spark, data_dir).select("policy_code",
                                             _percent(F.col("rate_good")).alias("good_percent"),
                                             _percent(F.col("rate_standard")).alias("standard_percent"))


def _table_latest_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _approved(hist.unpack_entries(_entries(spark, data_dir)))
    w = F.max_by(F.struct("proc_time", "entry_id", "offered_rate"), F.struct("proc_time", "entry_id"))
    return e.groupBy("ID").agg(w.alias("w")).select("ID", "w.proc_time", "w.entry_id",
                                                    "w.offered_rate")


def reissue_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest approval per borrower in the SQL decision table, as contracts."""
    return ct.contracts(_table_latest_approval(spark, data_dir), names_last_wins(spark, data_dir))


def reissue_contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning approvals of the SQL table whose borrower has no name line."""
    lk = names_last_wins(spark, data_dir).select(F.col("borrower_id").alias("ID"))
    return (_table_latest_approval(spark, data_dir).join(lk, "ID", "left_anti")
            .select("ID", "proc_time", "entry_id", F.lit("no_name").alias("reason")))


# --- stored decisions ----------------------------------------------------

def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the SQL decision table, oldest first."""
    return hist.history_in_order(_entries(spark, data_dir))


def preview_decisions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows by time, untruncated."""
    return hist.preview(_entries(spark, data_dir), n)


def monitor_decision_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timestamped sample of the decision table's row count."""
    return hist.count_sample(_entries(spark, data_dir))


def count_decisions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored decisions and distinct borrowers per day and class."""
    return hist.decisions_by_day(_entries(spark, data_dir))


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision times as 'yyyy-MM-dd HH:mm:ss' text and back."""
    return hist.timestamp_text(_entries(spark, data_dir))


def parse_decision_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, rate and reason of the table's flattened decisions."""
    return hist.unpack_entries(_entries(spark, data_dir)).select(
        "entry_id", "credit_class", "offered_rate", "reason", "spaced")


def decision_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, stored rate and reason of the Parquet log's arrays."""
    return hist.unpack_log(_log(spark, data_dir)).select(
        "proc_time", "ID", "log_file", "credit_class", "offered_rate", "reason")


def decision_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored twice by retried appends: the id kept and those to delete."""
    return hist.table_duplicates(_entries(spark, data_dir))


def decision_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet log without rows rewritten by a repeated batch."""
    return hist.log_dedup(_log(spark, data_dir))


def union_decision_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet log and SQL table as one history with a common schema."""
    return hist.union_logs(_log(spark, data_dir), _entries(spark, data_dir))


def audit_stored_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored decisions that today's tree would decide differently."""
    return hist.audit(_log(spark, data_dir))


def decision_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored class against today's class, with counts and shares."""
    return hist.confusion(_log(spark, data_dir))


def decision_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and stored class, the share of stored decisions today's tree
    would decide differently: where stored rules and current rules part."""
    return hist.drift_by_day(_log(spark, data_dir))


def backfill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet log's rows as the SQL table ``Decision`` stores them."""
    log = _log(spark, data_dir)
    return log.select(*hist.LOG_COLUMNS[:-1], decision_comma_space(F.col("Decision")).alias("Decision"))


# --- rate policies -------------------------------------------------------

def policy_asof_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions with the rates of the policy in force at the record time."""
    s = scored_records(messages_table(spark, data_dir)).where(F.col("leaf").isNotNull())
    s = policy_at(s.select("partition", "offset", "proc_time", "leaf", "credit_class"),
                  _policies(spark, data_dir))
    rate = (F.when(F.col("leaf") == "L2", F.col("rate_good"))
            .when(F.col("leaf").isin("L3", "L4", "L7"), F.col("rate_standard")))
    return s.select("partition", "offset", "proc_time", "policy_code", "credit_class",
                    rate.alias("offered_rate"))


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals and mean offered rate if each policy applied to every record."""
    s = scored_records(messages_table(spark, data_dir))
    c = s.agg(F.count(F.when(F.col("credit_class") == "Good", 1)).alias("good"),
              F.count(F.when(F.col("credit_class") == "Standard", 1)).alias("standard")).first()
    good, standard = F.lit(c["good"]).cast("long"), F.lit(c["standard"]).cast("long")
    approved = good + standard
    mean = F.when(approved > 0, (good * F.col("rate_good") + standard * F.col("rate_standard"))
                  / approved)
    return _policies(spark, data_dir).select("policy_code", approved.alias("approved"),
                                             good.alias("good"), standard.alias("standard"),
                                             mean.alias("mean_offered_rate"))


def stored_rate_policy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rates against the policy in force when they were decided."""
    u = _approved(hist.unpack_log(_log(spark, data_dir))).select(
        "proc_time", "credit_class", F.col("offered_rate").alias("stored_rate"))
    p = policy_at(u, _policies(spark, data_dir))
    p = p.withColumn("policy_rate", rate_for_class(F.col("credit_class")))
    return (p.groupBy("policy_code", "credit_class", "stored_rate")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("policy_rate").alias("policy_rate"))
            .withColumn("matches", F.when(F.col("stored_rate").isNotNull(),
                                          F.col("stored_rate") == F.col("policy_rate"))))


def contracts_in_force_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book by day: contracts started and in force, money lent, mean rate."""
    named = names_last_wins(spark, data_dir).select(F.col("borrower_id").alias("ID"))
    return in_force_by_day(latest_contract(spark, data_dir).join(named, "ID", "left_semi"))


def application_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's applicants are from those of the decision log, field by
    field, to tell when the tree needs a review."""
    return stability_by_month(decision_log_dedup(spark, data_dir), scored_decisions(spark, data_dir))
