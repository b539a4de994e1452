"""How far applicants have moved from those that the stored decisions were made on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.timefmt import utc_day
from creditflow.policy import DEFAULT_POLICY, CreditPolicy

GROUPS = 4
LEAST_SHARE = 0.0001


def _steps(value: F.Column, *limits: float) -> F.Column:
    """Which of the ranges between rising limits a number falls into; NULL is the last group."""
    group = F.when(value.isNull(), GROUPS - 1)
    for k, limit in enumerate(limits):
        group = group.when(value <= limit, k)
    return group.otherwise(len(limits))


def tree_groups(policy: CreditPolicy = DEFAULT_POLICY) -> F.Column:
    """Each field that the tree reads with the group, split at the tree's thresholds."""
    mix = F.when(F.col("Credit_Mix") == policy.mix_bad, 0).when(F.col("Credit_Mix") == policy.mix_standard, 1).otherwise(2)
    fields = {"Outstanding_Debt": _steps(F.col("Outstanding_Debt").cast("double"), policy.debt_limit), "Credit_Mix": mix,
              "Num_Credit_Card": _steps(F.col("Num_Credit_Card"), policy.cards_other_limit, policy.cards_standard_limit),
              "Interest_Rate": _steps(F.col("Interest_Rate"), policy.interest_high_debt_limit, policy.interest_standard_limit)}
    return F.explode(F.array(*[F.struct(F.lit(n).alias("field"), g.alias("group")) for n, g in fields.items()]))


def _counts(rows: DataFrame, *by: str) -> DataFrame:
    per_group = [F.count(F.when(F.col("g.group") == k, 1)) for k in range(GROUPS)]
    return rows.select("*", tree_groups().alias("g")).groupBy(*by, F.col("g.field").alias("field")).agg(
        F.count("*").alias("records"), F.array(*per_group).alias("groups"))


def stability_by_month(log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per month of ``decisions`` and field: ``records`` and the population stability
    index against ``log``, NULL if that is empty."""
    base = _counts(log).select("field", F.col("records").alias("all"), F.col("groups").alias("base"))
    months = _counts(decisions.withColumn("month", F.trunc(utc_day(F.col("proc_time")), "month")), "month")

    def term(k: int) -> F.Column:
        q = F.greatest(F.col("groups")[k] / F.col("records"), F.lit(LEAST_SHARE))
        p = F.greatest(F.col("base")[k] / F.col("all"), F.lit(LEAST_SHARE))
        return F.when(F.col("base").isNotNull(), (q - p) * F.log(q / p))

    return months.join(base, "field", "left").select(
        "month", "field", "records", sum((term(k) for k in range(1, GROUPS)), term(0)).alias("stability_index"))
