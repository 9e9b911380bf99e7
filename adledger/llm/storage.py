"""Intermediate tables in the shared folder, and scans of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Later steps restart from these files when an executor is lost, and see one fixed version
    of rows whose order or partition was decided at run time.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
