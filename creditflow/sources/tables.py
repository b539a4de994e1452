"""Named Parquet tables of a data folder, in batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_TABLE = "loan_messages"
PORTAL_TABLE = "portal_messages"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream; each file is read once, also across
    restarts (the checkpoint remembers which). The table may be a folder
    ``<name>.parquet/`` of part files, or a single file ``<name>.parquet``
    with later arrivals saved under the same name in subfolders."""
    from creditflow.sinks import fs

    base = data_dir.rstrip("/")
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.child_dirs(spark, base) and name + ".parquet" in fs.child_dirs(spark, base):
        return reader.parquet(f"{base}/{name}.parquet")
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .option("recursiveFileLookup", "true").parquet(base))


def scan_parquet_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.parquet`` data file directly inside a folder (not recursive:
    sub-folders are left alone), each row tagged with the file it came from."""
    from pyspark.sql import functions as F

    from creditflow.sinks import fs

    files = fs.child_files(spark, folder, ".parquet")
    if not files:
        raise FileNotFoundError(f"no .parquet files directly in {folder}")
    return spark.read.parquet(*files).withColumn("log_file", F.col("_metadata.file_name"))
