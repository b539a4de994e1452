"""Batch jobs over the application topic (``loan_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.encodings import decision_comma, decision_comma_space
from creditflow.functions.text import rate_text
from creditflow.operators import analytics
from creditflow.operators.class_history import class_periods
from creditflow.operators.decision import filter_approved as _approved
from creditflow.operators.messages import (decision_rows, distinct_records, message_rejects as _rejects,
                                           scored_records)
from creditflow.policy import DEFAULT_POLICY
from creditflow.sources.tables import MESSAGE_TABLE, read_table


def messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application topic's records, as stored."""
    return read_table(spark, data_dir, MESSAGE_TABLE)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct record's payload against the application schema."""
    return distinct_records(messages_table(spark, data_dir)).select(
        "partition", "offset", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card",
        "Interest_Rate", "corrupt")


def credit_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, class, approval, offered rate and refusal reason per record."""
    return scored_records(messages_table(spark, data_dir)).select(
        "partition", "offset", "leaf", "credit_class", "approved", "offered_rate", "reason")


def scored_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision log of the topic, computed in batch."""
    return decision_rows(scored_records(messages_table(spark, data_dir)))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be scored, with raw payload and reason."""
    return _rejects(messages_table(spark, data_dir))


def message_rejects_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined topic records per day and reason, for watching the
    producers' data quality over time."""
    return analytics.rejects_by_day(_rejects(messages_table(spark, data_dir)))


def decision_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decision as array, 'class,second' and 'class, second'."""
    d = scored_decisions(spark, data_dir)
    return d.select("partition", "offset", F.col("Decision").alias("decision_array"),
                    decision_comma(F.col("Decision")).alias("decision_comma"),
                    decision_comma_space(F.col("Decision")).alias("decision_comma_space"))


def filter_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved decisions with the offered rate as a number."""
    d = scored_decisions(spark, data_dir).withColumn("credit_class", F.get(F.col("Decision"), 0))
    return _approved(d).select("partition", "offset", "proc_time", "ID", "credit_class",
                               F.get(F.col("Decision"), 1).try_cast("double").alias("offered_rate"))


def credit_decision_custom_rates(spark: SparkSession, data_dir: str, rate_good: float = 0.07,
                                 rate_standard: float = 0.095) -> DataFrame:
    """Scoring with offered rates given as parameters."""
    policy = DEFAULT_POLICY.with_rates(rate_good, rate_standard)
    s = scored_records(messages_table(spark, data_dir), policy).where(F.col("leaf").isNotNull())
    text = (F.when(F.col("leaf") == "L2", F.lit(rate_text(policy.rate_good)))
            .when(F.col("approved"), F.lit(rate_text(policy.rate_standard))))
    return s.select("partition", "offset", "credit_class", "offered_rate",
                    text.alias("rate_text"), "Decision")


def decision_leaf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per tree leaf and rejects, with shares."""
    return analytics.leaf_counts(scored_records(messages_table(spark, data_dir)))


def approval_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records, approvals, refusals, rejects and mean offered rate."""
    return analytics.approval_by_day(scored_records(messages_table(spark, data_dir)))


def message_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, replayed copies, broken payloads, corrupt fields, outcomes."""
    m = messages_table(spark, data_dir)
    return analytics.quality_by_day(m, scored_records(m))


def decisions_by_credit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per raw credit-mix spelling."""
    return analytics.outcomes_by_mix(scored_records(messages_table(spark, data_dir)))


def borrower_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: counts by class, first and last time, highest debt."""
    return analytics.borrower_summary(scored_decisions(spark, data_dir))


def latest_decision_per_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's current decision and number of scored applications."""
    return analytics.latest_per_borrower(scored_decisions(spark, data_dir))


def top_borrowers_by_applications(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n borrowers who applied most often, exactly ranked."""
    return analytics.top_borrowers(scored_records(messages_table(spark, data_dir)), n)


def refused_then_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers refused and later approved on reapplying."""
    return analytics.refused_then_approved(scored_decisions(spark, data_dir))


def borrower_reapplication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between a borrower's consecutive scored applications and whether
    the decision changed, to see how refused borrowers come back."""
    return analytics.reapplication_gaps(scored_decisions(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records older than an earlier offset of their partition, and by how
    much. Copies share offset and timestamp, so they cannot change any
    record's earlier maximum: the scan runs on the rows as stored and only
    the (small) result is de-duplicated."""
    m = messages_table(spark, data_dir).select("topic", "partition", "offset",
                                               F.col("timestamp").alias("proc_time"))
    return analytics.late_records(m).distinct()


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their copies."""
    m = messages_table(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    return analytics.replayed(m)


def id_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower IDs that differ only in case or surrounding spaces."""
    return analytics.id_variants(distinct_records(messages_table(spark, data_dir)))


def approx_distinct_borrowers_by_day(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per day. Replayed copies
    cannot change a distinct count, so the records are not de-duplicated
    first: the only shuffle is the sketches' partial aggregates."""
    from creditflow.functions.timefmt import utc_day
    from creditflow.operators.messages import flatten_messages
    r = flatten_messages(messages_table(spark, data_dir)).where(F.col("ID").isNotNull())
    return r.groupBy(utc_day(F.col("proc_time")).alias("day")).agg(
        F.approx_count_distinct("ID", rsd).alias("borrowers"))


def approx_debt_quantiles_by_class(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of debt per class (rank error
    1/accuracy), with exact record counts."""
    d = scored_decisions(spark, data_dir).select(
        F.get(F.col("Decision"), 0).alias("credit_class"),
        F.col("Outstanding_Debt").cast("double").alias("debt")).where(~F.isnan("debt"))
    q = F.percentile_approx("debt", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("credit_class").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("credit_class", "records", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_borrowers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy hitters: borrowers with at least ``share`` of all records.

    Counts are partially aggregated per task before the shuffle, so the
    shuffle carries one row per (task, borrower) and a hot borrower costs no
    more than any other; the totals are exact, which the estimate allows.
    """
    r = distinct_records(messages_table(spark, data_dir)).where(F.col("ID").isNotNull())
    counts = r.groupBy("ID").agg(F.count(F.lit(1)).alias("records"))
    total = r.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("records") >= total * F.lit(share)).select("ID", "records")


def borrower_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's periods of unchanged credit class, to look up the class held at
    any past moment."""
    return class_periods(scored_decisions(spark, data_dir)).select(
        "ID", "period_no", "credit_class", "valid_from", "valid_to", "applications")
