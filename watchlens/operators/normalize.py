"""Normalisation: the stages that turn enriched export rows into history rows.

Every stage adds columns with built-in expressions and needs no shuffle; only the final
de-duplication in :func:`build_history` shuffles, on the fine-grained key
``(person, activity_hash)``, so one busy person still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions import (activity_hash, activity_type, content_type, is_short,
                                 iso_duration_seconds, local_wall_clock, parse_instant)
from watchlens.schemas import HISTORY_COLUMNS, LOCAL_OFFSET_MINUTES


def key_activity(rows: DataFrame) -> DataFrame:
    """Add ``activity_hash`` over the raw time text, URL and title."""
    return rows.withColumn(
        "activity_hash", activity_hash(F.col("time_text"), F.col("title_url"), F.col("title")))


def classify_activity(rows: DataFrame) -> DataFrame:
    """Add ``activity_type``, the verb of the title."""
    return rows.withColumn("activity_type", activity_type(F.col("title")))


def classify_content(rows: DataFrame) -> DataFrame:
    """Add ``content_type`` (ad, post, short, video, other) and the title-only ``is_short``."""
    return rows.withColumns({
        "content_type": content_type(F.col("is_ad"), F.col("title"), F.col("title_url")),
        "is_short": is_short(F.col("title")),
    })


def localize_activity(rows: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Add the instant ``time`` and its wall clock ``time_eat``, by default that of East Africa."""
    return (rows.withColumn("time", parse_instant(F.col("time_text")))
            .withColumn("time_eat", local_wall_clock(F.col("time"), offset_minutes)))


def normalize_durations(rows: DataFrame) -> DataFrame:
    """Add ``video_duration_seconds`` (bigint) from the ISO-8601 ``video_duration``."""
    return rows.withColumn("video_duration_seconds",
                           iso_duration_seconds(F.col("video_duration")))


def normalize(enriched: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """All normalisation stages over enriched rows, one output row per input row.

    ``offset_minutes`` is the local time's distance from UTC.
    """
    return (enriched.transform(key_activity).transform(classify_activity)
            .transform(classify_content).transform(localize_activity, offset_minutes)
            .transform(normalize_durations))


def numbered_copies(rows: DataFrame, export_files: DataFrame, *apart: Column) -> DataFrame:
    """Add ``landed_at`` and ``copy``, which numbers the rows of a key in landing order from 1.

    Rows that differ in ``apart`` are numbered apart. Rows that a lookup has dealt out by ``entry_key`` are
    not shuffled again.
    """
    landed = export_files.select(F.col("export_file").alias("src_file"), "landed_at")
    dealt = [name for name in ("entry_key",) if name in rows.columns]
    order = Window.partitionBy(*dealt, "person", "activity_hash", *apart).orderBy(
        F.col("landed_at").asc_nulls_last(), F.col("src_file").asc(), F.col("src_pos").asc())
    return rows.join(landed, "src_file", "left").withColumn("copy", F.row_number().over(order))


def build_history(valid_rows: DataFrame, export_files: DataFrame,
                  keep_source: bool = False) -> DataFrame:
    """One row per ``(person, activity_hash)``: the first occurrence by landing order.

    Among rows sharing a key, the row from the earliest-landed export wins, then the lower
    file name, then the lower position. Spark plans ``row_number() = 1`` with a partial group
    limit before the shuffle, so repeated rows are dropped map-side where they meet.
    """
    first = numbered_copies(valid_rows, export_files).filter(F.col("copy") == 1)
    columns = [F.col(c).cast("int").alias(c) if c == "video_duration_seconds" else F.col(c)
               for c in HISTORY_COLUMNS]
    if keep_source:
        columns += [F.col("src_file"), F.col("src_pos"), F.col("landed_at")]
    return first.select(*columns)
