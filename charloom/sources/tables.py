"""Access to a folder of Parquet tables, one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` (a local path or any Hadoop URI)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
