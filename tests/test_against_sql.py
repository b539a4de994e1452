"""Jobs whose result the SQL in plans/sql states, run in Spark and in DuckDB
over the same tables and compared as multisets (or in order where the order
is part of the result)."""

from collections import Counter

import pytest

from creditflow.plans import files, oracle, topic

from conftest import duck, rows_of
ORDERED = {"decision_history", "preview_decisions", "top_borrowers_by_applications"}


@pytest.mark.parametrize("bucket_size", [7, 64, 1000])
def test_late_messages_across_offset_buckets(spark, bucket_size):
    import os
    from pyspark.sql import functions as F

    from creditflow.operators.analytics import late_records
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names, expected = duck(data_dir, oracle.sql_for("late_messages"))
    m = topic.messages_table(spark, data_dir).select(
        "topic", "partition", "offset", F.col("timestamp").alias("proc_time")).distinct()
    got = rows_of(late_records(m, bucket_size=bucket_size))
    assert Counter(got) == Counter(expected)
