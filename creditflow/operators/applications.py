"""From application file lines to typed applications, messages and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.json_codec import encode_application
from creditflow.functions.numbers import parse_decimal_comma, parse_int32
from creditflow.sources.applications import clean_line, scan_application_lines

MIN_FIELDS = 15
# Positions (from 0) of the scored fields in an application line.
POS_ID, POS_CARDS, POS_INTEREST, POS_MIX, POS_DEBT = 0, 6, 7, 13, 14


def project_positional(fields: DataFrame) -> DataFrame:
    """Type the five scored fields by position; ``valid`` when the three
    numbers parse and the line has at least 15 fields."""
    typed = fields.select(
        "source_file", "line_no", "line", "n_fields",
        F.col(f"f{POS_ID}").alias("ID"),
        parse_decimal_comma(F.col(f"f{POS_DEBT}")).alias("Outstanding_Debt"),
        F.col(f"f{POS_MIX}").alias("Credit_Mix"),
        parse_int32(F.col(f"f{POS_CARDS}")).alias("Num_Credit_Card"),
        parse_int32(F.col(f"f{POS_INTEREST}")).alias("Interest_Rate"))
    valid = ((F.col("n_fields") >= MIN_FIELDS) & F.col("Num_Credit_Card").isNotNull()
             & F.col("Interest_Rate").isNotNull() & F.col("Outstanding_Debt").isNotNull())
    return typed.withColumn("valid", valid)


def typed_lines(lines: DataFrame) -> DataFrame:
    return project_positional(scan_application_lines(lines))


def line_reject_reason() -> F.Column:
    return (F.when(F.col("n_fields") < MIN_FIELDS, "short_row")
            .when(F.col("Num_Credit_Card").isNull(), "bad_cards")
            .when(F.col("Interest_Rate").isNull(), "bad_interest")
            .when(F.col("Outstanding_Debt").isNull(), "bad_debt"))


def line_rejects(typed: DataFrame) -> DataFrame:
    return typed.where(~F.col("valid")).select("source_file", "line_no", "line",
                                               line_reject_reason().alias("reason"))


def publishable(typed: DataFrame) -> DataFrame:
    """Valid lines with the message key (the file name) and JSON payload."""
    return typed.where("valid").select(
        "source_file", "line_no", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card",
        "Interest_Rate", F.col("source_file").alias("msg_key"),
        encode_application(F.col("ID"), F.col("Outstanding_Debt"), F.col("Credit_Mix"),
                           F.col("Num_Credit_Card"), F.col("Interest_Rate")).alias("value"))


def file_report(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, data lines, published, rejects by
    reason, and data lines repeating an earlier data line's text."""
    all_lines = lines.withColumn("line", clean_line(F.col("line"))).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when((F.col("line") == "") & (F.col("line_no") != 1), 1)).alias("empty_lines"))
    reason = line_reject_reason()
    outcome = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("published"),
        *[F.count(F.when(~F.col("valid") & (reason == r), 1)).alias(r)
          for r in ("short_row", "bad_cards", "bad_interest", "bad_debt")])
    repeats = (typed.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("source_file").agg(F.sum(F.col("n") - 1).alias("repeated_lines")))
    return (all_lines.join(outcome, "source_file", "left").join(repeats, "source_file", "left")
            .select("source_file", "total_lines", "empty_lines",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("data_lines", "published", "short_row", "bad_cards",
                                "bad_interest", "bad_debt", "repeated_lines")]))
