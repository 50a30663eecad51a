"""The history table's constraints, checked before any write.

A stored table has no constraints of its own, so every load checks them first and sends the
rows that break them to a quarantine table with the reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_MAX = 2_147_483_647


def with_reasons(normalized: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``reasons``: the rules a row breaks, in the order time, category, duration."""
    listed = categories.select(F.col("category_id").alias("_listed_id")).distinct()
    checked = normalized.join(listed, F.col("category_id") == F.col("_listed_id"), "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("time").isNull() | F.col("time_eat").isNull(), F.lit("time")),
        F.when(F.col("category_id").isNotNull() & F.col("_listed_id").isNull(),
               F.lit("category")),
        F.when(F.col("video_duration_seconds") > INT_MAX, F.lit("duration"))))
    return checked.withColumn("reasons", reasons).drop("_listed_id")


def validate_history(checked: DataFrame) -> DataFrame:
    """The rows that break at least one rule, with their reasons."""
    return (checked.filter(F.size("reasons") > 0)
            .select("person", "src_file", "src_pos", "reasons"))


def passing_rows(checked: DataFrame) -> DataFrame:
    """The rows that break no rule."""
    return checked.filter(F.size("reasons") == 0)


def validation_rejects(checked: DataFrame) -> DataFrame:
    """Rejected rows in quarantine layout, naming the person as exported."""
    return (checked.filter(F.size("reasons") > 0)
            .select(F.col("src_file").alias("export_file"), F.col("src_pos").alias("entry_pos"),
                    F.col("person_raw").alias("person"), "reasons"))
