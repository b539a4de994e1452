"""Periods in which a borrower held one credit class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators.analytics import order_key


def class_periods(decisions: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per borrower and longest run of records with one class: ``period_no`` (from 1),
    ``credit_class``, ``valid_from``, ``valid_to`` (exclusive; NULL for the last) and
    ``applications``.

    No task sees all records of a borrower. Records are cut into (borrower, time
    bucket) groups, in which changes of class are numbered. A table with one row per
    group, as many as the log has buckets of time, tells each group how many periods
    came before it, whether its first run goes on from there, and what comes after it:
    when the next period starts and how many records its last run still gets.
    """
    width = bucket_seconds * 1_000_000
    d = decisions.where(F.col("ID").isNotNull()).select(
        "ID", F.get("Decision", 0).alias("credit_class"), order_key().alias("k"),
        F.floor(F.unix_micros("proc_time") / width).alias("bucket")).where(F.col("bucket").isNotNull())
    # Runs are used twice below. The join needs a bucket on both sides: asked for here, it
    # leaves both uses alike, so that records are read, decoded and shuffled once.
    inside = Window.partitionBy("ID", "bucket")
    changed = F.coalesce((F.lag("credit_class").over(inside.orderBy("k")) != F.col("credit_class")).cast("long"), F.lit(0))
    runs = (d.withColumn("changed", changed).withColumn("run", F.sum("changed").over(inside.orderBy("k")))
            .groupBy("ID", "bucket", "run").agg(F.min("k.proc_time").alias("valid_from"), F.max("credit_class").alias("credit_class"),
                                                F.count("*").alias("applications")))
    groups = runs.groupBy("ID", "bucket").agg(
        F.max("run").alias("changes"), F.min_by("credit_class", "run").alias("first"), F.max_by("credit_class", "run").alias("last"),
        F.min_by("applications", "run").alias("first_applications"), F.min("valid_from").alias("start"),
        F.min(F.when(F.col("run") > 0, F.col("valid_from"))).alias("first_change"))
    along = Window.partitionBy("ID").orderBy("bucket")
    fresh = F.coalesce(F.lag("last").over(along) != F.col("first"), F.lit(True))
    groups = groups.withColumn("fresh", fresh).select(
        "ID", "bucket", "fresh",
        (F.sum(F.col("fresh").cast("long") + F.col("changes")).over(along) - F.col("changes")).alias("number"),
        F.when(F.col("fresh"), F.col("start")).otherwise(F.col("first_change")).alias("opening"),
        # Records so far that went on with the last run of the group before theirs.
        F.sum(F.when(F.col("fresh"), 0).otherwise(F.col("first_applications"))).over(along).alias("carried"))
    # Read backwards, the groups after a row are those before it, and the sums need one pass.
    back = Window.partitionBy("ID").orderBy(F.desc("bucket"))
    opened = F.when(F.col("opening").isNotNull(), F.struct("opening", "carried"))
    groups = (groups.withColumn("next", F.last(opened, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("all_carried", F.first("carried").over(back)).where(F.col("opening").isNotNull())
              .select("ID", "bucket", "fresh", "number", F.col("next.opening").alias("next_opening"),
                      (F.coalesce("next.carried", "all_carried") - F.col("carried")).alias("still_to_come")))
    change = F.lead("valid_from").over(inside.orderBy("run"))
    return (runs.withColumn("change", change).join(groups, ["ID", "bucket"]).where((F.col("run") > 0) | F.col("fresh"))
            .select("ID", (F.col("number") + F.col("run")).alias("period_no"), "credit_class", "valid_from",
                    F.coalesce("change", "next_opening").alias("valid_to"),
                    (F.col("applications") + F.when(F.col("change").isNull(), F.col("still_to_come")).otherwise(0)).alias("applications")))
