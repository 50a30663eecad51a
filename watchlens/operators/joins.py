"""Join helpers that keep the big side evenly spread."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_null_key(key: Column, *row_id: Column) -> Column:
    """A join key that sends rows with a null key to different partitions.

    A null key never matches in an equi-join, but hash partitioning still sends every such row
    to one task. Replacing it with a row-unique text that no real id can equal spreads those
    rows without changing the join result. Real ids never start with a control character.
    """
    return F.coalesce(key, F.concat(F.lit("\u0001"), *[c.cast("string") for c in row_id]))
