"""Filters on the history table.

Time filters are half-open ranges on ``time_eat`` against ``timestamp_ntz`` literals, which
reach the Parquet scan as pushed filters; ``year(time_eat) = y`` would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def watched_videos(history: DataFrame) -> DataFrame:
    """The watched long-form videos: verb ``watched`` and content ``video``."""
    return history.filter((F.col("activity_type") == "watched")
                          & (F.col("content_type") == "video"))


def _ntz(day: dt.date) -> Column:
    return F.make_timestamp_ntz(F.lit(day.year), F.lit(day.month), F.lit(day.day),
                                F.lit(0), F.lit(0), F.lit(0))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def parse_year(year: int | str | None) -> int | None:
    """A year parameter: ``None`` or ``'all'`` mean no bound; other non-numbers are an error."""
    if year is None or (isinstance(year, str) and year.strip().lower() == "all"):
        return None
    try:
        return int(year)
    except (TypeError, ValueError):
        raise ValueError(f"year must be a number or 'all', not {year!r}") from None


def time_range(year: int | str | None = None, date_from: str | dt.date | None = None,
               date_to: str | dt.date | None = None, column: str = "time_eat") -> Column:
    """The condition for a local year and an inclusive local date range; absent bounds drop."""
    cond = F.lit(True)
    y = parse_year(year)
    ts = F.col(column)
    if y is not None:
        cond = cond & (ts >= _ntz(dt.date(y, 1, 1))) & (ts < _ntz(dt.date(y + 1, 1, 1)))
    if date_from is not None:
        cond = cond & (ts >= _ntz(_as_date(date_from)))
    if date_to is not None:
        cond = cond & (ts < _ntz(_as_date(date_to) + dt.timedelta(days=1)))
    return cond


def year_partitions(year: int | str | None = None, date_from: str | dt.date | None = None,
                    date_to: str | dt.date | None = None, column: str = "year") -> Column:
    """The same bounds on the stored ``year`` partition column, for partition pruning."""
    cond = F.lit(True)
    y = parse_year(year)
    if y is not None:
        cond = cond & (F.col(column) == y)
    if date_from is not None:
        cond = cond & (F.col(column) >= _as_date(date_from).year)
    if date_to is not None:
        cond = cond & (F.col(column) <= _as_date(date_to).year)
    return cond


def slice_time(history: DataFrame, year: int | str | None = None,
               date_from: str | dt.date | None = None,
               date_to: str | dt.date | None = None) -> DataFrame:
    """Rows in a local year and an inclusive local date range, each bound optional.

    On the stored table, which is partitioned by local year, the same bounds also prune
    partitions.
    """
    cond = time_range(year, date_from, date_to)
    if "year" in history.columns:
        cond = cond & year_partitions(year, date_from, date_to)
    return history.filter(cond)


def _member(df: DataFrame, column: str, values) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        keys = values.select(values.columns[0]).withColumnRenamed(values.columns[0], "_value")
        return df.join(keys, F.col(column) == F.col("_value"), "left_semi")
    return df.filter(F.col(column).isin(list(values)))


def slice_dimensions(history: DataFrame, category: str | None = None, countries=None,
                     channels=None) -> DataFrame:
    """Rows of a category, a set of channel countries and a set of channel ids.

    Comparison is exact; nulls never match. A set may be a list or a one-column DataFrame,
    which is applied as a semi join.
    """
    df = history if category is None else history.filter(F.col("category_id") == category)
    return _member(_member(df, "channel_country", countries), "channel_id", channels)
