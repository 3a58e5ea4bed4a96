"""Distributed sinks.  Every sink replaces its previous output, and an empty
frame still writes its columns, so a rerun after a failure leaves exactly the
outputs of one clean run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Headered, comma-separated text; quotes are escaped by doubling, a null
    is written as an empty cell, and leading or trailing spaces are kept."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))
    return path


def write_json(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read text written by :func:`write_csv` back under a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", "")
            .csv(path))
