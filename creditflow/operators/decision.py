"""The credit decision tree as native Spark expressions.

The tree reads only the fields on a record's path. When one of those is NULL
the decision is undefined (every decision column NULL) and the record belongs
in the rejects; no ``otherwise`` branch swallows it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from creditflow.functions.text import rate_text
from creditflow.policy import APPROVED_CLASSES, DEFAULT_POLICY, CreditPolicy

DECISION_COLUMNS = ("leaf", "credit_class", "approved", "offered_rate", "reason")


def leaf(debt: Column, mix: Column, cards: Column, interest: Column,
         policy: CreditPolicy = DEFAULT_POLICY) -> Column:
    """Leaf 'L1'..'L8' of the tree, or NULL when a value it compares is NULL.

    Debt is widened to double before the comparison, so a 32-bit 1494.26 is
    above the limit, and NaN is high debt. The mix is compared exactly and
    NULL-safely: NULL or any other spelling takes the 'other' branch.
    """
    d = debt.cast("double")
    low = d <= F.lit(policy.debt_limit)
    high = d > F.lit(policy.debt_limit)
    bad = mix.eqNullSafe(policy.mix_bad)
    standard = mix.eqNullSafe(policy.mix_standard)
    other = ~bad & ~standard
    std_ok_interest = interest <= F.lit(policy.interest_standard_limit)
    return (F.when(low & bad, "L1")
            .when(low & other & (cards <= F.lit(policy.cards_other_limit)), "L2")
            .when(low & other & (cards > F.lit(policy.cards_other_limit)), "L3")
            .when(low & standard & std_ok_interest & (cards <= F.lit(policy.cards_standard_limit)), "L4")
            .when(low & standard & std_ok_interest & (cards > F.lit(policy.cards_standard_limit)), "L5")
            .when(low & standard & (interest > F.lit(policy.interest_standard_limit)), "L6")
            .when(high & (interest <= F.lit(policy.interest_high_debt_limit)), "L7")
            .when(high & (interest > F.lit(policy.interest_high_debt_limit)), "L8"))


LEAF_CLASS = {"L1": "Poor", "L2": "Good", "L3": "Standard", "L4": "Standard",
              "L5": "Poor", "L6": "Poor", "L7": "Standard", "L8": "Poor"}


def _lookup(table: dict, key: Column) -> Column:
    """Value for ``key`` in a constant map (NULL for a NULL or unknown key).
    The map is one folded literal, which keeps generated code small."""
    pairs = [F.lit(x) for kv in table.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), key)


def _leaf_reasons(policy: CreditPolicy) -> dict:
    return {"L1": policy.reason_diversified, "L5": policy.reason_too_many_cards,
            "L6": policy.reason_interest_for_mix, "L8": policy.reason_interest_for_debt}


def _leaf_rates(policy: CreditPolicy) -> dict:
    return {"L2": policy.rate_good, "L3": policy.rate_standard,
            "L4": policy.rate_standard, "L7": policy.rate_standard}


def leaf_class(lf: Column) -> Column:
    return _lookup(LEAF_CLASS, lf)


def leaf_reason(lf: Column, policy: CreditPolicy = DEFAULT_POLICY) -> Column:
    return _lookup(_leaf_reasons(policy), lf)


def leaf_rate(lf: Column, rate_good: Column, rate_standard: Column) -> Column:
    return F.when(lf == "L2", rate_good).when(lf.isin("L3", "L4", "L7"), rate_standard)


def score(df: DataFrame, policy: CreditPolicy = DEFAULT_POLICY, debt: str = "Outstanding_Debt",
          mix: str = "Credit_Mix", cards: str = "Num_Credit_Card",
          interest: str = "Interest_Rate") -> DataFrame:
    """Add leaf, credit_class, approved, offered_rate and reason."""
    lf = leaf(F.col(debt), F.col(mix), F.col(cards), F.col(interest), policy)
    return (df.withColumn("leaf", lf)
            .withColumn("credit_class", leaf_class(F.col("leaf")))
            .withColumn("approved", F.col("credit_class").isin(*APPROVED_CLASSES))
            .withColumn("offered_rate", _lookup(_leaf_rates(policy), F.col("leaf")))
            .withColumn("reason", leaf_reason(F.col("leaf"), policy)))


def decision_array(policy: CreditPolicy = DEFAULT_POLICY, lf: str = "leaf") -> Column:
    """``[class, rate text]`` for approvals, ``[class, refusal text]`` for
    refusals, NULL when undefined. Rates are written as their shortest text."""
    c = F.col(lf)
    second = {**{k: rate_text(v) for k, v in _leaf_rates(policy).items()}, **_leaf_reasons(policy)}
    return F.when(c.isNotNull(), F.array(leaf_class(c), _lookup(second, c)))


def filter_approved(df: DataFrame, class_col: str = "credit_class") -> DataFrame:
    """Approved decisions: class exactly 'Good' or 'Standard'."""
    return df.where(F.col(class_col).isin(*APPROVED_CLASSES))


_SCORER_RESULT = StructType([StructField("Decision", ArrayType(StringType())),
                             StructField("error", StringType())])


def custom_scorer(df: DataFrame, fn: Callable[..., list],
                  fields: tuple[str, ...] = ("Outstanding_Debt", "Credit_Mix",
                                             "Num_Credit_Card", "Interest_Rate")) -> DataFrame:
    """Score with a user row function returning a list; elements are written
    as text. A row on which the function raises gets ``error`` set and a NULL
    ``Decision`` instead of failing the job; split with ``scorer_rejects``."""

    def safe(*args):
        try:
            out = fn(*args)
            return (None if out is None else [None if x is None else str(x) for x in out], None)
        except Exception as exc:
            return (None, f"{type(exc).__name__}: {exc}")

    scorer = F.udf(safe, _SCORER_RESULT, useArrow=True)
    return (df.withColumn("_scored", scorer(*[F.col(f) for f in fields]))
            .withColumn("Decision", F.col("_scored.Decision"))
            .withColumn("error", F.col("_scored.error"))
            .drop("_scored"))


def tree_row_function(policy: CreditPolicy = DEFAULT_POLICY) -> Callable[..., list]:
    """The policy's tree as a plain Python row function, for ``custom_scorer``.

    It returns ``[class, rate]`` or ``[class, refusal text]`` and, like any
    row function, raises on a NULL it has to compare.
    """
    reasons = _leaf_reasons(policy)
    rates = _leaf_rates(policy)

    def decide(debt, mix, cards, interest):
        if not debt <= policy.debt_limit:
            lf = "L7" if interest <= policy.interest_high_debt_limit else "L8"
        elif mix == policy.mix_bad:
            lf = "L1"
        elif mix == policy.mix_standard:
            if interest > policy.interest_standard_limit:
                lf = "L6"
            else:
                lf = "L4" if cards <= policy.cards_standard_limit else "L5"
        else:
            lf = "L2" if cards <= policy.cards_other_limit else "L3"
        return [LEAF_CLASS[lf], rates.get(lf, reasons.get(lf))]

    return decide
