"""Folder operations through Hadoop's FileSystem, so the same code works on
local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging only)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def child_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Files directly inside a folder (not recursive) ending in ``suffix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath()) for s in fs.listStatus(p)
            if s.isFile() and s.getPath().getName().endswith(suffix)]


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))
