"""Borrower name lookup files: ``ID;name`` lines without a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.applications import clean_line, read_text_lines

_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(source_file, line_no, line)`` of lookup files as
    ``borrower_id, full_name, source_file, line_no``; empty fields are NULL,
    names are kept verbatim, empty lines are skipped."""
    data = lines.withColumn("line", clean_line(F.col("line"))).where(F.col("line") != "")
    parsed = data.select("source_file", "line_no", F.inline(F.array(
        F.from_csv(F.col("line"), "borrower_id string, full_name string", _OPTIONS))))
    return parsed.select(F.when(F.col("borrower_id") != "", F.col("borrower_id")).alias("borrower_id"),
                         F.when(F.col("full_name") != "", F.col("full_name")).alias("full_name"),
                         "source_file", "line_no")


def read_name_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read every lookup file of a folder into name lines."""
    return parse_name_lines(read_text_lines(spark, folder, pattern))
