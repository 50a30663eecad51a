"""Reading stored tables that may not exist yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; a missing table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """A copy of ``schema`` with extra fields appended."""
    return T.StructType(list(schema.fields) + list(fields))


ROWS_THAT_FILL_FILES = 100_000  # in a partition on average; smaller ones get one file or few


def replace_partitions(rows: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions named by ``values`` with ``rows`` and leave all others as they are.

    ``rows`` must not read the partitions that they replace, so callers stage them first. A partition that
    gets no rows keeps an empty file.
    """
    gathered = (rows.hint("rebalance", F.col(column)) if rows.count() < ROWS_THAT_FILL_FILES * len(values)
                else rows)
    (gathered.write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    filled = {row[0] for row in rows.select(column).distinct().collect()}
    for value in set(values) - filled:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")
