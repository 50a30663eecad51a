"""Catalogue answers for videos and channels, turned into one-row-per-id dimensions.

An id can be fetched more than once; the latest answer wins. The dimensions are joined to a
much larger activity table, so they must have exactly one row per id to keep row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_image(thumbnails: Column, sizes: tuple[str, ...]) -> Column:
    """The first size whose URL is present and non-empty."""
    return F.coalesce(*[F.nullif(thumbnails[size]["url"], F.lit("")) for size in sizes])


def _latest_answer(items: DataFrame, id_name: str, **fields: Column) -> DataFrame:
    """One row per id with the named fields of the answer with the latest ``fetched_at``.

    Each field is picked by itself, so the scan leaves out the fields that nobody reads.
    """
    return items.groupBy(F.col("id").alias(id_name)).agg(
        *[F.max_by(value, "fetched_at").alias(name) for name, value in fields.items()])


def _video_fields() -> dict[str, Column]:
    return {"category_id": F.col("snippet.categoryId"),
            "channel_id": F.col("snippet.channelId"),
            "duration_text": F.col("contentDetails.duration"),
            "thumbnail_url": _first_image(F.col("snippet.thumbnails"),
                                          ("maxres", "high", "medium", "default"))}


def _channel_fields() -> dict[str, Column]:
    return {"country": F.col("snippet.country"),
            "image_url": _first_image(F.col("snippet.thumbnails"), ("high", "medium", "default"))}


def video_dimension(video_items: DataFrame) -> DataFrame:
    """video_id, category_id, channel_id, duration_text and the best thumbnail."""
    return _latest_answer(video_items, "video_id", **_video_fields())


def channel_dimension(channel_items: DataFrame) -> DataFrame:
    """channel_id, country as sent and the best avatar."""
    return _latest_answer(channel_items, "channel_id", **_channel_fields())


def _all_answers(items: DataFrame, id_name: str, fields: dict[str, Column]) -> DataFrame:
    """One row per id with ``answers``, all that were ever fetched, oldest first."""
    answer = F.struct("fetched_at", *[value.alias(name) for name, value in fields.items()])
    return items.groupBy(F.col("id").alias(id_name)).agg(
        F.array_sort(F.collect_set(answer)).alias("answers"))


def video_answers(video_items: DataFrame) -> DataFrame:
    """video_id and every answer for it, with the fields of the video dimension."""
    return _all_answers(video_items, "video_id", _video_fields())


def channel_answers(channel_items: DataFrame) -> DataFrame:
    """channel_id and every answer for it, with the fields of the channel dimension."""
    return _all_answers(channel_items, "channel_id", _channel_fields())


def metadata_refetch_changes(video_items: DataFrame) -> DataFrame:
    """Videos answered at two or more instants, and which fields differ first to last.

    Exact copies of an answer count once because answers are counted by distinct instant.
    """
    answer = F.struct(F.col("snippet.categoryId").alias("category"),
                      F.col("snippet.channelId").alias("channel"),
                      F.col("contentDetails.duration").alias("duration"))
    per_id = (video_items.groupBy("id")
              .agg(F.count_distinct("fetched_at").alias("answers"),
                   F.min_by(answer, "fetched_at").alias("first"),
                   F.max_by(answer, "fetched_at").alias("last"))
              .filter(F.col("answers") >= 2))
    return per_id.select(
        F.col("id").alias("video_id"), "answers",
        *[(~F.col(f"first.{f}").eqNullSafe(F.col(f"last.{f}"))).alias(f"{f}_changed")
          for f in ("category", "channel", "duration")])
