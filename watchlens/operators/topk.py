"""Top-k per group with a total order.

``row_number() <= k`` over a window is planned by Spark with a per-partition group limit ahead
of the shuffle, so a hot group sends at most k rows per map task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    """Ascending, binary order, nulls last."""
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    """Descending, nulls last."""
    return F.col(name).desc_nulls_last()


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in the given order, numbered from 1."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) <= k))


def global_top_k(df: DataFrame, order_by: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of the whole frame, numbered from 1.

    The sort-and-limit keeps k rows per partition before merging, and only those k rows are
    numbered, so no task ever holds the whole frame.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
