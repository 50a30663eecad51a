"""Small stored summaries of each person's months, which answer for any range of months.

Distinct channels and videos of a range cannot be added up from its months. Sketches can be merged: one that
saw a channel twice counts it once. With 2**14 registers their standard error is 0.8 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTERS_LOG2 = 14


def write_month_summaries(v: DataFrame, path: str) -> None:
    """Summarise watched videos per person and local month and write the table anew.

    A month holds the sketches ``channels`` and ``videos`` and the number of ``active_days``, counted from one
    bit per day of the month.
    """
    day = F.expr("shiftleft(1L, dayofmonth(time_eat))")
    (v.groupBy("person", F.date_format("time_eat", "yyyy-MM").alias("month"))
     .agg(F.hll_sketch_agg("channel_id", REGISTERS_LOG2).alias("channels"),
          F.hll_sketch_agg("video_id", REGISTERS_LOG2).alias("videos"),
          F.bit_count(F.bit_or(day)).cast("bigint").alias("active_days"))
     .write.mode("overwrite").parquet(path))


def distincts_for_months(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Per person distinct channels and videos (estimates) and active days (exact) from ``first`` to ``last``.

    Both months, written like 2024-07, belong to the range. Only the stored summaries are read. People without
    a watched video in the range are absent.
    """
    months = spark.read.parquet(path).where(F.col("month").between(first, last))
    return months.groupBy("person").agg(
        F.hll_sketch_estimate(F.hll_union_agg("channels")).cast("double").alias("channels"),
        F.hll_sketch_estimate(F.hll_union_agg("videos")).cast("double").alias("videos"),
        F.sum("active_days").alias("active_days"))
