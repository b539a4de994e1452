"""What became of each application that the loan service handled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = ("topic string, partition int, offset long, proc_time timestamp, ID string, Decision array<string>, "
                  "outcome string")


def outcomes(scored: DataFrame, names: DataFrame) -> DataFrame:
    """Each scored record with its outcome: ``rejected`` without a decision, ``refused``,
    ``contract`` for an approval whose borrower has a line in the name lookup, else
    ``no_name``."""
    known = names.select(F.col("borrower_id").alias("ID"), F.lit(True).alias("named"))
    outcome = (F.when(F.col("Decision").isNull(), "rejected").when(~F.col("approved"), "refused")
               .when(F.col("named"), "contract").otherwise("no_name"))
    return scored.join(known, "ID", "left").select("topic", "partition", "offset", "proc_time", "ID", "Decision", outcome.alias("outcome"))
