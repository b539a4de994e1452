"""The loan book by day: which contracts are in force, and what they lend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.timefmt import utc_day


def in_force_by_day(contracts: DataFrame, months: int = 3, principal: int = 1000) -> DataFrame:
    """Per day with a contract in force: ``day, started, in_force, principal_pln,
    mean_rate``. contracts: ``proc_time`` (of the approval) and ``offered_rate``.

    Starts and ends become events of a day, added up along the calendar, so the work
    after one aggregation depends on the number of days alone. Rates are added as
    decimals: what a start adds, its end takes away exactly.
    """
    start = utc_day(F.col("proc_time"))
    terms = contracts.select(start.alias("start"), F.add_months(start, months).alias("end"),
                             F.col("offered_rate").cast("decimal(20,10)").alias("rate"))
    events = terms.select(F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change"), F.col("rate").alias("rate")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"), (-F.col("rate")).cast("decimal(20,10)").alias("rate")))).alias("e")).select("e.*")
    days = events.groupBy("day").agg(F.sum(F.when(F.col("change") > 0, 1).otherwise(0)).alias("started"),
                                     F.sum("change").alias("change"), F.sum("rate").alias("rate"))
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")  # one row a day
    book = calendar.join(days, "day", "left").select(
        "day", F.coalesce("started", F.lit(0)).alias("started"), F.sum("change").over(so_far).alias("in_force"),
        F.sum("rate").over(so_far).alias("rates"))
    return book.where("in_force > 0").select(
        "day", "started", "in_force", (principal * F.col("in_force")).alias("principal_pln"),
        (F.col("rates").cast("double") / F.col("in_force")).alias("mean_rate"))
