"""Borrowers who send a refused application again, unchanged, within minutes.

Only refused records matter: equal fields get equal decisions. Each is kept under its
fields and the hour it falls into, and under the next hour too if that begins within
the ten minutes after it, so that the state of a key holds all that can come before its
records and little more. A record that arrives late is put in its place by time; if it
changes which refusal came last before another record, that record's alert is sent
again. The last refusal before a record only ever moves closer, so the largest
``refused_at`` sent is the final one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.json_codec import APPLICATION_FIELDS
from creditflow.operators.decision import score
from creditflow.operators.messages import flatten_messages
from creditflow.policy import DEFAULT_POLICY, CreditPolicy

WITHIN_SECONDS = 600
SPAN = 3_600_000_000  # microseconds
ALERT_SCHEMA = "topic string, partition int, offset long, proc_time timestamp, ID string, refused_at timestamp"


def refused_applications(envelopes: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Refused records with an ID: their fields, coordinates and time in microseconds."""
    return score(flatten_messages(envelopes), policy).where((F.col("credit_class") == "Poor") & F.col("ID").isNotNull()).select(
        "topic", "partition", "offset", F.unix_micros("proc_time").alias("at"), *APPLICATION_FIELDS)


def reapplication_alerts(envelopes: DataFrame, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """A stream of alerts: records with a refusal of the same fields at most so many
    seconds before them, and the time of the last such refusal known so far."""
    within = within_seconds * 1_000_000

    def span(at: F.Column) -> F.Column:
        return F.floor(at / SPAN)

    # The time of a micro-batch is the same for all its rows, also when it is repeated.
    now = F.current_timestamp()
    record = F.struct("at", "topic", "partition", "offset", "seen")
    kept = refused_applications(envelopes).withColumn("seen", now).withColumn(
        "span", F.explode(F.sequence(span(F.col("at")), span(F.col("at") + within)))).groupBy(
        *APPLICATION_FIELDS, "span").agg(F.sort_array(F.collect_set(record)).alias("all"))

    def with_previous(records: str, pair: Callable[[F.Column, F.Column], F.Column]) -> F.Column:
        others = F.size(records) - 1
        return F.zip_with(F.slice(records, 2, others), F.slice(records, 1, others), pair)

    def place(r: F.Column) -> F.Column:
        return F.struct(r["at"], r["topic"], r["partition"], r["offset"])

    # Copies of a record count once: the one seen first, which stands before the others.
    again = with_previous("all", lambda r, before: F.when(place(r) != place(before), r))
    once = F.concat(F.slice("all", 1, 1), F.filter(again, lambda r: r.isNotNull()))
    pairs = with_previous("once", lambda r, before: F.struct(
        r.alias("r"), before["at"].alias("refused"), before["seen"].alias("before_seen")))
    # A pair is news if one of the two is: else its alert has been sent.
    news = F.filter("pairs", lambda p: (span(p["r"]["at"]) == F.col("span")) & (p["r"]["at"] - p["refused"] <= within)
                    & ((p["r"]["seen"] == F.col("now")) | (p["before_seen"] == F.col("now"))))
    sent = kept.where(F.size("all") > 1).withColumn("once", once).select(
        "ID", "span", pairs.alias("pairs"), now.alias("now")).select("ID", F.explode(news).alias("p"))
    return sent.select("p.r.topic", "p.r.partition", "p.r.offset", F.timestamp_micros("p.r.at").alias("proc_time"), "ID",
                       F.timestamp_micros("p.refused").alias("refused_at"))


def final_alerts(sent: DataFrame) -> DataFrame:
    """One row per flagged record, from all alerts sent for it."""
    return sent.groupBy("topic", "partition", "offset", "proc_time", "ID").agg(F.max("refused_at").alias("refused_at")).withColumn(
        "wait_seconds", F.floor((F.unix_micros("proc_time") - F.unix_micros("refused_at")) / 1_000_000).cast("long"))
