"""Batch jobs over application file lines (``application_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.numbers import parse_decimal_comma
from creditflow.operators import applications as apps
from creditflow.operators.decision import decision_array, score
from creditflow.sources.applications import FIELDS, scan_application_lines
from creditflow.sources.tables import read_table

LINES_TABLE = "application_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE)


def scan_applications_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines as text fields f0..f17."""
    return scan_application_lines(_lines(spark, data_dir)).select("source_file", "line_no", *FIELDS)


def parse_decimal_comma_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt text (field 14) read as a number, decimal comma or point."""
    f = scan_application_lines(_lines(spark, data_dir))
    return f.select("source_file", "line_no", F.col("f14").alias("raw"),
                    parse_decimal_comma(F.col("f14")).alias("value"))


def project_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five scored fields typed by position, with ``valid``."""
    return apps.typed_lines(_lines(spark, data_dir)).select(
        "source_file", "line_no", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card",
        "Interest_Rate", "valid")


def application_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be published, with the reason."""
    return apps.line_rejects(apps.typed_lines(_lines(spark, data_dir)))


def application_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines read, published, rejected by reason, empty, repeated."""
    lines = _lines(spark, data_dir)
    return apps.file_report(lines, apps.typed_lines(lines))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON payload of each valid line."""
    return apps.publishable(apps.typed_lines(_lines(spark, data_dir))).select(
        "source_file", "line_no", F.col("value").alias("json"))


def replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the replay publishes: typed fields, key and payload."""
    return apps.publishable(apps.typed_lines(_lines(spark, data_dir)))


def score_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines scored directly, debt rounded to 32-bit float first."""
    rows = apps.publishable(apps.typed_lines(_lines(spark, data_dir))).withColumn(
        "Outstanding_Debt", F.col("Outstanding_Debt").cast("float"))
    s = score(rows).where(F.col("leaf").isNotNull())
    return s.select("source_file", "line_no", "ID", "Outstanding_Debt", "Credit_Mix",
                    "Num_Credit_Card", "Interest_Rate", decision_array().alias("Decision"))
