"""Compaction of Parquet tables and folders filled with many small files.

A catalog table is compacted into a fresh folder, and its location is switched in
one step of the catalog: readers see all old files or all new ones. Files that
writers add to the old folder meanwhile are carried over.

A bare folder has no such switch. The rows are rewritten into a hidden staging folder sized by the input's
bytes, then the folders are swapped by two renames: readers see the old set
of files or the new one, never a mix (between the renames the path is briefly
absent). The replaced files are kept beside the folder under a
``.replaced-<id>`` name for the operator to remove. An append sink that
writes new files into the folder can continue afterwards.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

from creditflow.sinks import fs

TARGET_FILE_BYTES = 128 * 1024 * 1024


def folder_bytes(spark: SparkSession, folder: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
               .getContentSummary(p).getLength())


def compact_folder(spark: SparkSession, folder: str,
                   target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite ``folder`` into files of about ``target_file_bytes``;
    returns where the replaced files were moved.

    A folder written by the stream sinks (one ``batch_id=<n>`` folder per
    micro-batch) keeps that layout: all rows move into the folder of the
    newest batch, so the sink's next batch appends beside it."""
    folder = folder.rstrip("/")
    files = max(1, math.ceil(folder_bytes(spark, folder) / target_file_bytes))
    tag = uuid.uuid4().hex[:8]
    staging = f"{folder}.compacting-{tag}"
    batches = [int(d.split("=", 1)[1]) for d in fs.child_dirs(spark, folder) if d.startswith("batch_id=")]
    if batches:
        rows = spark.read.parquet(folder).drop("batch_id")
        rows.repartition(files).write.mode("error").parquet(f"{staging}/batch_id={max(batches)}")
    else:
        (spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)
         .repartition(files).write.mode("error").parquet(staging))
    replaced = f"{folder}.replaced-{tag}"
    if not fs.rename(spark, folder, replaced):
        fs.delete_own(spark, staging)
        raise RuntimeError(f"could not move {folder} aside")
    if not fs.rename(spark, staging, folder):
        fs.rename(spark, replaced, folder)
        raise RuntimeError(f"could not move the compacted files into {folder}")
    return replaced


def _data_files(spark: SparkSession, folder: str) -> set[str]:
    return set(fs.child_files(spark, folder, ".parquet"))


def compact_table(spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite an unpartitioned Parquet table into files of about
    ``target_file_bytes`` in a folder beside its present one, and switch the table to
    it. Returns the old folder, whose files are left for running readers.

    A writer that resolved the old location before the switch may still commit there;
    what it adds is carried over right after the switch."""
    old = table_location(spark, table)
    seen = _data_files(spark, old)
    new = f"{old.rstrip('/')}.{uuid.uuid4().hex[:8]}"
    rows = spark.read.schema(spark.table(table).schema).parquet(*sorted(seen)) if seen else spark.table(table).limit(0)
    rows.repartition(max(1, math.ceil(folder_bytes(spark, old) / target_file_bytes))).write.parquet(new)
    seen = carry_over(spark, old, new, seen)  # before the switch, so that readers never miss them
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    carry_over(spark, old, new, seen)
    spark.catalog.refreshTable(table)
    return old


def table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return details["data_type"]


def carry_over(spark: SparkSession, old: str, new: str, seen: set[str]) -> set[str]:
    """Append to ``new`` what was added to ``old`` beyond the files seen; returns all files."""
    found = _data_files(spark, old)
    if found - seen:
        spark.read.parquet(*sorted(found - seen)).write.mode("append").parquet(new)
    return found | seen
