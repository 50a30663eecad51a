"""Moving a stored history to another time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.functions.times import local_wall_clock


def rezone_history(spark: SparkSession, history: DataFrame, zone: str, path: str) -> DataFrame:
    """Write the history with ``time_local``, its wall clock in ``zone``, partitioned by local year.

    ``zone`` is a region name, whose daylight saving time applies, or a fixed offset such as
    ``+05:30``. An unknown zone fails before anything is written. Instants stay as they are.
    """
    def wall_clock(instant):
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), local_wall_clock(instant, 0))

    spark.range(1).select(wall_clock(F.timestamp_micros("id"))).collect()
    local = (history.drop("year").withColumn("time_local", wall_clock(F.col("time")))
             .withColumn("year", F.year("time_local")))
    (local.hint("rebalance", F.col("year")).write.mode("error").option("compression", "zstd")
     .partitionBy("year").parquet(path))
    return spark.read.schema(local.schema).parquet(path)
