"""Per-person sync bookmarks as exported by the previous loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.functions.slugs import normalized_slug
from watchlens.functions.times import parse_instant


def bookmarks_from_sync_state(sync_state: DataFrame) -> DataFrame:
    """person and ``last_synced_time``, the instant of the stored ISO-8601 value (null if none)."""
    return (sync_state.filter(F.col("state_key") == "last_synced_time")
            .select(normalized_slug(F.col("person")).alias("person"),
                    parse_instant(F.col("state_value")).alias("last_synced_time")))
