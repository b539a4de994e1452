"""Application files: ';'-separated text with one header line per file.

Lines arrive as rows ``(source_file, line_no, line)`` — from a table of file
lines, or from ``read_text_lines`` over raw files — and are split into
fields by position with Spark's CSV parser (``from_csv``), so a quoted field
may hold ';' and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_COUNT = 18
FIELDS = [f"f{i}" for i in range(FIELD_COUNT)]
_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Ends a line as one more field, so that the parser itself says how many came before.
_MARK = "\u0001end"
_MOST_FIELDS = 24


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of text rows ``(source_file, block, line)`` read in
    splits, without a task holding a whole file.

    Each split counts its lines; a prefix sum over the splits of a file (a
    table with one row per split) gives every split its first line number,
    and a row's position inside its split completes it.
    """
    from pyspark.sql import Window

    rows = raw.withColumn("seq", F.monotonically_increasing_id())
    blocks = rows.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("n"),
                                                      F.min("seq").alias("first"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("source_file", "block", "first",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (rows.join(blocks, ["source_file", "block"])
            .select("source_file",
                    (F.col("before") + F.col("seq") - F.col("first") + 1).cast("long").alias("line_no"),
                    "line"))


def _text_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Raw files as numbered lines ``(source_file, line_no, line)``, read in
    parallel splits. Only '\n' ends a line; a trailing '\r' stays for
    ``clean_line`` to remove."""
    return number_lines(_text_columns(
        spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)))


def stream_text_lines(spark: SparkSession, folder: str, pattern: str = "*.csv",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw files as a stream of unnumbered text rows ``(source_file, block,
    line)``: each file arriving in the folder is read once, also across
    restarts of a checkpointed query. A micro-batch holds whole files, so
    ``number_lines`` on the batch gives the line numbers."""
    reader = spark.readStream.option("pathGlobFilter", pattern).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _text_columns(reader.format("text").load(folder))


def clean_line(line: F.Column) -> F.Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def scan_application_lines(lines: DataFrame) -> DataFrame:
    """Data lines split into text fields f0..f17, plus ``n_fields``.

    The first line of each file and empty lines yield nothing. Empty fields
    and fields missing at the end of a short line are NULL; fields beyond the
    eighteenth are dropped. Values are kept verbatim. ``n_fields`` is what the
    parser finds, counted up to 24.
    """
    every = [f"f{i}" for i in range(_MOST_FIELDS)]
    schema = ", ".join(f"{f} string" for f in every)
    data = lines.withColumn("line", clean_line(F.col("line"))).where(
        (F.col("line_no") != 1) & (F.col("line") != ""))
    # Parse once and expand the struct through a generator: the optimizer
    # would otherwise re-parse the line for every field it reads.
    parsed = data.select("source_file", "line_no", "line",
                         F.inline(F.array(F.from_csv(F.concat("line", F.lit(";" + _MARK)), schema, _CSV_OPTIONS))))
    # An unclosed quote takes the mark into its field, which then is the last one.
    n_fields = F.coalesce(*[F.when(F.col(f) == _MARK, F.lit(i)).when(F.endswith(F.col(f), F.lit(";" + _MARK)), F.lit(i + 1))
                            for i, f in enumerate(every)], F.lit(_MOST_FIELDS))
    values = [F.when(F.col(f) == _MARK, F.lit("")).when(F.endswith(F.col(f), F.lit(";" + _MARK)), F.expr(
        f"left({f}, length({f}) - {len(_MARK) + 1})")).otherwise(F.col(f)) for f in FIELDS]
    return parsed.select("source_file", "line_no", "line",
                         *[F.when(v != "", v).alias(f) for f, v in zip(FIELDS, values, strict=True)],
                         n_fields.alias("n_fields"))
