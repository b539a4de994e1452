"""Stream aggregates: the running totals that replace polling a table's row
count, and decisions per event-time hour and class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.sinks.files import write_batch


def running_totals(scored: DataFrame) -> DataFrame:
    """Distinct records seen, scored and rejected, as one running row."""
    return scored.groupBy().agg(F.count(F.lit(1)).alias("records"),
                                F.count(F.when(F.col("leaf").isNotNull(), 1)).alias("decisions"),
                                F.count(F.when(F.col("leaf").isNull(), 1)).alias("rejected"))


def hourly_class_counts(scored: DataFrame) -> DataFrame:
    """Scored records per UTC clock hour of record time and class, with the
    mean debt (NaN excluded). Late records update their own hour."""
    d = scored.where(F.col("leaf").isNotNull())
    debt = F.col("Outstanding_Debt").cast("double")
    return (d.groupBy(F.window("proc_time", "1 hour"), F.col("credit_class"))
            .agg(F.count(F.lit(1)).alias("decisions"),
                 F.avg(F.when(~F.isnan(debt), debt)).alias("mean_debt"))
            .select(F.col("window.start").alias("window_start"), "credit_class", "decisions",
                    "mean_debt"))


def snapshot_sink(folder: str, stamp: str | None = None):
    """``foreachBatch`` sink publishing the complete result of each batch as
    its own folder; ``stamp`` adds the batch time under that name."""
    def sink(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn(stamp, F.date_trunc("second", F.current_timestamp())) if stamp else df
        write_batch(out, folder, batch_id)
    return sink
