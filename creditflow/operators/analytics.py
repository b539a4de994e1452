"""Reports over scored topic records.

Per-borrower results are plain aggregations (partial aggregation on the map
side), never a window over all records of one borrower: one borrower may
hold a large share of all records, and such a window would put all of them
in one task. Where order within a borrower matters, records are cut into
time buckets first and only a small per-bucket table is ordered per borrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.timefmt import utc_day
from creditflow.policy import LEAVES
from creditflow.session import checkpoint_root


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def order_key() -> F.Column:
    """Record order within a borrower: time, then partition, then offset."""
    return F.struct("proc_time", "partition", "offset")


def leaf_counts(scored: DataFrame) -> DataFrame:
    """Records per leaf L1..L8 plus REJECT, zero rows included, with shares."""
    counts = scored.groupBy(F.coalesce("leaf", F.lit("REJECT")).alias("leaf")).agg(
        F.count(F.lit(1)).alias("records"))
    spark = scored.sparkSession
    all_leaves = spark.createDataFrame([(x,) for x in [*LEAVES, "REJECT"]], "leaf string")
    joined = all_leaves.join(F.broadcast(counts), "leaf", "left").select(
        "leaf", F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return joined.withColumn("share", F.col("records") / total)


def approval_by_day(scored: DataFrame) -> DataFrame:
    approved = _count_if(F.col("approved"))
    scored_n = _count_if(F.col("leaf").isNotNull())
    return (scored.groupBy(utc_day(F.col("proc_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), scored_n.alias("scored"),
                 approved.alias("approved"),
                 _count_if(F.col("credit_class") == "Poor").alias("refused"),
                 _count_if(F.col("leaf").isNull()).alias("rejected"),
                 F.avg(F.when(F.col("approved"), F.col("offered_rate"))).alias("mean_offered_rate"))
            .withColumn("approval_rate",
                        F.when(F.col("scored") > 0, F.col("approved") / F.col("scored")))
            .select("day", "records", "scored", "approved", "refused", "rejected",
                    "approval_rate", "mean_offered_rate"))


def outcomes_by_mix(scored: DataFrame) -> DataFrame:
    return (scored.groupBy(F.col("Credit_Mix").alias("credit_mix"))
            .agg(F.count(F.lit(1)).alias("records"),
                 _count_if(F.col("leaf").isNotNull()).alias("scored"),
                 _count_if(F.col("approved")).alias("approved"),
                 _count_if(F.col("credit_class") == "Poor").alias("refused"))
            .withColumn("approval_rate",
                        F.when(F.col("scored") > 0, F.col("approved") / F.col("scored"))))


def borrower_summary(decisions: DataFrame) -> DataFrame:
    """Per borrower over scored records: counts by class, first and last
    time, highest debt (NaN above every number)."""
    cls = F.get(F.col("Decision"), 0)
    return (decisions.where(F.col("ID").isNotNull()).groupBy("ID")
            .agg(F.count(F.lit(1)).alias("applications"),
                 _count_if(cls == "Good").alias("good"),
                 _count_if(cls == "Standard").alias("standard"),
                 _count_if(cls == "Poor").alias("poor"),
                 F.min("proc_time").alias("first_time"),
                 F.max("proc_time").alias("last_time"),
                 F.max(F.col("Outstanding_Debt").cast("double")).alias("max_debt")))


def latest_per_borrower(decisions: DataFrame) -> DataFrame:
    """The latest scored record of each borrower, by (proc_time, partition,
    offset), with the number of scored records."""
    latest = F.max_by(F.struct("proc_time", "partition", "offset", "Decision"), order_key())
    return (decisions.where(F.col("ID").isNotNull()).groupBy("ID")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("applications"))
            .select("ID", "w.proc_time", "w.partition", "w.offset",
                    F.get(F.col("w.Decision"), 0).alias("credit_class"), "w.Decision",
                    "applications"))


def top_borrowers(scored: DataFrame, n: int = 10) -> DataFrame:
    """The n borrowers with most records, ranked; ties by ID."""
    counts = (scored.where(F.col("ID").isNotNull()).groupBy("ID")
              .agg(F.count(F.lit(1)).alias("records"),
                   _count_if(F.col("approved")).alias("approved")))
    top = counts.orderBy(F.col("records").desc(), F.col("ID").asc()).limit(n)
    # The n rows are ranked in one small task after the distributed top-n.
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("ID").asc()))
    return top.select(rank.cast("int").alias("rank"), "ID", "records", "approved")


def refused_then_approved(decisions: DataFrame) -> DataFrame:
    """Borrowers refused and later approved, with the wait and the refusals
    before that approval. Records without an ID form one group of their own.
    Two aggregations joined back on ID (NULL-safe), no per-borrower window."""
    cls = F.get(F.col("Decision"), 0)
    checkpoint_root(decisions.sparkSession)
    # The slim per-record table feeds three branches that prune different
    # columns; it is written once to the checkpoint folder instead of
    # decoding the topic three times.
    rows = decisions.select(
        "ID", order_key().alias("k"), (cls == "Poor").alias("poor"),
        cls.isin("Good", "Standard").alias("ok")).checkpoint()
    first_refusal = rows.where("poor").groupBy("ID").agg(F.min("k").alias("fr"))
    r, f = rows.alias("r"), first_refusal.alias("f")
    after = (r.where("r.ok").join(f, F.col("r.ID").eqNullSafe(F.col("f.ID")))
             .where(F.col("r.k") > F.col("f.fr"))
             .groupBy(F.col("r.ID").alias("ID"))
             .agg(F.min("r.k").alias("fa"), F.first("f.fr").alias("fr")))
    a = after.alias("a")
    before = (r.where("r.poor").join(a, F.col("r.ID").eqNullSafe(F.col("a.ID")))
              .where(F.col("r.k") < F.col("a.fa")).groupBy(F.col("r.ID").alias("ID"))
              .agg(F.count(F.lit(1)).alias("refusals_before")))
    b = before.alias("b")
    return (a.join(b, F.col("a.ID").eqNullSafe(F.col("b.ID")))
            .select(F.col("a.ID").alias("ID"), F.col("a.fr.proc_time").alias("first_refusal"),
                    F.col("a.fa.proc_time").alias("first_approval_after"),
                    F.floor((F.unix_micros("a.fa.proc_time") - F.unix_micros("a.fr.proc_time"))
                            / 1_000_000).cast("long").alias("wait_seconds"),
                    "b.refusals_before"))


def late_records(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Records whose timestamp is below the greatest timestamp of earlier
    offsets in the same partition.

    A prefix maximum over a whole topic partition would run in one task, so
    offsets are cut into buckets: each bucket gets the maximum of all earlier
    buckets from a small per-bucket table, and a running maximum inside the
    bucket finishes the scan.
    """
    r = records.select("partition", "offset", "proc_time").withColumn(
        "bucket", F.floor(F.col("offset") / bucket_size))
    per_bucket = r.groupBy("partition", "bucket").agg(F.max("proc_time").alias("bmax"))
    earlier = Window.partitionBy("partition").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_bucket.select("partition", "bucket",
                              F.max("bmax").over(earlier).alias("carry"))
    inside = Window.partitionBy("partition", "bucket").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (r.join(carry, ["partition", "bucket"])
               .withColumn("prior_max", F.greatest(F.max("proc_time").over(inside), F.col("carry"))))
    return (scanned.where(F.col("proc_time") < F.col("prior_max"))
            .select("partition", "offset", "proc_time", "prior_max",
                    ((F.unix_micros("prior_max") - F.unix_micros("proc_time")) / 1e6)
                    .alias("lateness_seconds")))


def replayed(messages: DataFrame) -> DataFrame:
    return (messages.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("timestamp").alias("proc_time"))
            .where(F.col("copies") >= 2))


def id_variants(records: DataFrame) -> DataFrame:
    """IDs that differ only in ASCII case or surrounding spaces. Only ASCII
    letters are upper-cased; other characters are kept as they are."""
    normal = F.translate(F.trim(F.col("ID")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    raw = (records.where(F.col("ID").isNotNull())
           .groupBy("ID").agg(F.count(F.lit(1)).alias("n")).withColumn("normal_id", normal))
    return (raw.groupBy("normal_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"),
                 F.sum(F.when(F.col("ID") == F.col("normal_id"), F.col("n")).otherwise(0))
                 .alias("canonical_records"))
            .where(F.col("variants") >= 2))


def quality_by_day(messages: DataFrame, scored: DataFrame) -> DataFrame:
    """Rows and copies per day from the raw table, record flags from the
    de-duplicated scored records, joined on day."""
    raw = messages.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))
    rec = scored.groupBy(utc_day(F.col("proc_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("empty_payload")).alias("empty_payloads"),
        _count_if(F.col("malformed")).alias("malformed"),
        _count_if(F.col("corrupt")).alias("corrupt"),
        _count_if(F.col("leaf").isNotNull()).alias("scored"),
        _count_if(F.col("leaf").isNull()).alias("rejected"))
    return (raw.join(rec, "day")
            .select("day", "rows", "records", (F.col("rows") - F.col("records")).alias("copies"),
                    "empty_payloads", "malformed", "corrupt", "scored", "rejected"))


def rejects_by_day(rejects: DataFrame) -> DataFrame:
    """Quarantined records per UTC day and reason."""
    return (rejects.groupBy(utc_day(F.col("proc_time")).alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def reapplication_gaps(decisions: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """For every scored record of a borrower after the first: the previous
    record (by time, partition, offset), the gap in whole seconds, and
    whether the class changed.

    A window over one borrower would hold all of a hot borrower's records in
    one task. Records are instead cut into (borrower, time bucket) groups:
    each group finds predecessors locally, and its first record takes the
    last record of the borrower's previous non-empty bucket, from a table
    with one row per (borrower, bucket).
    """
    width = bucket_seconds * 1_000_000
    d = (decisions.where(F.col("ID").isNotNull())
         .select("ID", "partition", "offset", "proc_time",
                 F.get(F.col("Decision"), 0).alias("credit_class"))
         .withColumn("bucket", F.floor(F.unix_micros("proc_time") / width))
         .withColumn("rec", F.struct(order_key().alias("k"), "credit_class")))
    last = d.groupBy("ID", "bucket").agg(F.max_by("rec", F.col("rec.k")).alias("last"))
    carry = last.select("ID", "bucket", F.lag("last").over(
        Window.partitionBy("ID").orderBy("bucket")).alias("carry"))
    inside = Window.partitionBy("ID", "bucket").orderBy(F.col("rec.k"))
    prev = F.coalesce(F.lag("rec").over(inside), F.col("carry"))
    return (d.join(carry, ["ID", "bucket"]).withColumn("prev", prev).where(F.col("prev").isNotNull())
            .select("ID", "partition", "offset", "proc_time",
                    F.col("prev.k.proc_time").alias("previous_time"),
                    F.floor((F.unix_micros("proc_time") - F.unix_micros("prev.k.proc_time")) / 1_000_000)
                    .cast("long").alias("gap_seconds"),
                    F.col("prev.credit_class").alias("previous_class"), "credit_class",
                    (F.col("credit_class") != F.col("prev.credit_class")).alias("changed")))
