"""The membership filter that leaves out rows before a join."""

import numpy as np
from pyspark.sql import functions as F

from creditflow.llm.filters import filter_of, likely


def test_row_numbers_of_many_partitions_are_told_apart(spark):
    """Row numbers of different partitions share their low bits."""
    rows = spark.range(0, 64_000, numPartitions=32).select(F.monotonically_increasing_id().alias("row"))
    wanted = rows.where("pmod(row, 8589934592) < 20")
    kept = likely(rows, "row", filter_of(wanted, "row"))
    assert kept.join(wanted, "row").count() == wanted.count() == 640
    assert kept.count() < 640 + 0.1 * 64_000


def test_never_misses_a_member(spark):
    values = np.random.default_rng(0).integers(-2**63, 2**63 - 1, 5000)
    members = spark.createDataFrame([(int(v),) for v in values], "value long")
    assert filter_of(members, "value").may_hold(values).all()
    assert not filter_of(members.limit(0), "value").may_hold(values).any()
