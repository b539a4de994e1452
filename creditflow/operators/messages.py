"""Topic records: decoding, de-duplication, scoring and quarantine.

A record is identified by (topic, partition, offset); a replayed export may
deliver the same record twice, identical in every column. Payloads are
decoded before de-duplicating, so the shuffle carries the five parsed fields
rather than the raw JSON whenever the raw payload is not needed downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.json_codec import APPLICATION_FIELDS, with_decoded_application
from creditflow.operators.decision import decision_array, score
from creditflow.policy import DEFAULT_POLICY, CreditPolicy

RECORD_KEY = ["topic", "partition", "offset"]
DECISION_LOG_FIELDS = ["proc_time", *APPLICATION_FIELDS]


def flatten_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Envelope to flat rows: record coordinates, ``proc_time`` (the record
    timestamp), the decoded fields, and the ``corrupt``, ``malformed`` and
    ``empty_payload`` flags."""
    cols = [F.col("topic"), F.col("partition"), F.col("offset"),
            F.col("timestamp").alias("proc_time"),
            (F.col("value").isNull() | (F.length("value") == 0)).alias("empty_payload")]
    if keep_value:
        cols.append(F.col("value"))
    names = ["topic", "partition", "offset", "proc_time", "empty_payload"] + (["value"] if keep_value else [])
    decoded = with_decoded_application(messages.select(*cols, F.col("value").alias("_value")),
                                       "_value", "_p")
    return decoded.select(*names, "_p.*")


def distinct_records(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """One decoded row per distinct record.

    Copies of a record are identical in every column, so removing duplicate
    rows is the same as keeping one row per (topic, partition, offset). It
    plans as a hash aggregation with map-side combining, where keeping the
    first row per key would sort the whole topic."""
    return flatten_messages(messages, keep_value).distinct()


def scored_records(messages: DataFrame, policy: CreditPolicy = DEFAULT_POLICY,
                   keep_value: bool = False) -> DataFrame:
    """Distinct records with the decision columns and the ``Decision`` array
    (NULL when the decision is undefined)."""
    return score(distinct_records(messages, keep_value), policy).withColumn(
        "Decision", decision_array(policy))


def decision_rows(scored: DataFrame) -> DataFrame:
    """The decision log of scored records: coordinates, ``proc_time``, the
    five fields as decoded, and ``Decision``; undefined decisions excluded."""
    return scored.where(F.col("leaf").isNotNull()).select(
        "partition", "offset", *DECISION_LOG_FIELDS, "Decision")


def reject_reason(policy: CreditPolicy = DEFAULT_POLICY):
    """Why a record has no decision: the first of empty_payload, malformed,
    null_debt, or the first NULL field the tree compares on its path."""
    d = F.col("Outstanding_Debt").cast("double")
    low = d <= F.lit(policy.debt_limit)
    standard = F.col("Credit_Mix").eqNullSafe(policy.mix_standard)
    bad = F.col("Credit_Mix").eqNullSafe(policy.mix_bad)
    interest_null = F.col("Interest_Rate").isNull()
    cards_null = F.col("Num_Credit_Card").isNull()
    return (F.when(F.col("empty_payload"), "empty_payload")
            .when(F.col("malformed"), "malformed")
            .when(F.col("Outstanding_Debt").isNull(), "null_debt")
            .when(~low & interest_null, "null_interest")
            .when(low & standard & interest_null, "null_interest")
            .when(low & ~bad & cards_null, "null_cards"))


def message_rejects(messages: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Records that cannot be scored, with the raw payload and the reason."""
    scored = score(distinct_records(messages, keep_value=True), policy)
    return scored.where(F.col("leaf").isNull()).select(
        "partition", "offset", "proc_time", "value", reject_reason(policy).alias("reason"))
