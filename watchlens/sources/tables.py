"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlens.schemas import INPUT_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of that table."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
