"""The video category dimension and its update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_categories(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a feed of ``(seq, category_id, category_name)`` as an upsert on the id.

    Updates with a null, empty or blank name are rejected. Per id the accepted update with the
    highest ``seq`` wins, which is the same as applying the feed in order; known ids take the
    new name as sent and unknown ids are inserted. Replaying the feed changes nothing.
    """
    accepted = updates.filter(F.col("category_name").isNotNull()
                              & ~F.col("category_name").rlike(r"^\s*$"))
    latest = (accepted.groupBy("category_id")
              .agg(F.max_by("category_name", "seq").alias("new_name")))
    return (current.join(latest, "category_id", "full_outer")
            .select("category_id",
                    F.coalesce("new_name", "category_name").alias("category_name")))
