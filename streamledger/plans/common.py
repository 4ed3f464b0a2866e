"""Shared helpers for the jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamledger.session import prepare


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table of the folder, with the session prepared for the jobs."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))
