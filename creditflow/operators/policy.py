"""Rate policies by validity period, and scoring as of a record's time.

Policies may overlap; at any instant the policy in force with the latest
``valid_from`` applies. The policy table is first cut into non-overlapping
segments, each with its winning policy, so every record falls into at most
one segment and needs no per-record ranking afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.policy import DEFAULT_POLICY

_DAY_US = 86_400_000_000


def policy_segments(policies: DataFrame) -> DataFrame:
    """``seg_start``, ``seg_end`` (NULL = open) and the winning policy's
    code and rates, for every stretch of time in which the winner is constant."""
    bounds = (policies.select(F.col("valid_from").alias("t"))
              .union(policies.where(F.col("valid_to").isNotNull()).select(F.col("valid_to").alias("t")))
              .distinct())
    # The boundary list has at most two rows per policy.
    nxt = F.lead("t").over(Window.orderBy("t"))
    segs = bounds.select(F.col("t").alias("seg_start"), nxt.alias("seg_end"))
    in_force = (F.col("valid_from") <= F.col("seg_start")) & (
        F.col("valid_to").isNull() | (F.col("seg_start") < F.col("valid_to")))
    win = F.max_by(F.struct("policy_code", "rate_good", "rate_standard"),
                   F.struct("valid_from", "policy_code"))
    return (segs.join(policies, in_force).groupBy("seg_start", "seg_end").agg(win.alias("p"))
            .select("seg_start", "seg_end", "p.policy_code", "p.rate_good", "p.rate_standard"))


def policy_at(df: DataFrame, policies: DataFrame, ts: str = "proc_time") -> DataFrame:
    """Add ``policy_code``, ``rate_good`` and ``rate_standard`` of the policy
    in force at ``ts``; where none is, NULL code and the default rates."""
    segs = policy_segments(policies)
    inside = (F.col(ts) >= F.col("seg_start")) & (
        F.col("seg_end").isNull() | (F.col(ts) < F.col("seg_end")))
    def day(t: F.Column) -> F.Column:
        return F.floor(F.unix_micros(t) / _DAY_US)

    # Records and segments meet by day. Nothing changes after the last boundary,
    # so all later days count as one, and an open segment ends there.
    later = day(F.lit(policies.select(F.max(F.greatest("valid_from", "valid_to"))).scalar())) + 1
    by_day = segs.withColumn("_seg_day", F.explode(F.sequence(
        day(F.col("seg_start")), F.coalesce(day(F.col("seg_end")), later))))
    joined = (df.withColumn("_day", F.least(day(F.col(ts)), later))
              .join(by_day, (F.col("_day") == F.col("_seg_day")) & inside, "left"))
    return joined.select(*df.columns, "policy_code",
                         F.coalesce("rate_good", F.lit(DEFAULT_POLICY.rate_good)).alias("rate_good"),
                         F.coalesce("rate_standard", F.lit(DEFAULT_POLICY.rate_standard))
                         .alias("rate_standard"))


def rate_for_class(cls: F.Column) -> F.Column:
    return F.when(cls == "Good", F.col("rate_good")).when(cls == "Standard", F.col("rate_standard"))
