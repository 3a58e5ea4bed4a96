"""Folder helpers for jobs: Hadoop file-system listings (driver-side metadata
only) and versioned tables whose versions become visible when committed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write committed (``_SUCCESS``)."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(version_path(table_dir, versions[-1]))


def write_next(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back.  Readers keep
    seeing the previous version until this one commits; an interrupted write
    leaves an uncommitted folder that the next write replaces."""
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    path = version_path(table_dir, (versions[-1] + 1) if versions else 1)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def file_states(spark: SparkSession, tables: Iterable[DataFrame]) -> set[tuple[str, int, int]]:
    """Path, length and change time of the files next to those that the tables were read from."""
    found = set()
    for folder in {path.rsplit("/", 1)[0] for table in tables for path in table.inputFiles()}:
        fs, root = _fs(spark, folder)
        found |= {(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(root) if s.isFile()}
    return found
