"""Catalogue metadata as it was known when something was watched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.functions.durations import iso_duration_seconds
from watchlens.operators.joins import spread_null_key
from watchlens.sources.catalogue import channel_answers, video_answers


def _known_at(answers: Column, time: Column) -> Column:
    """The last answer fetched at or before ``time``, else the first one; ``answers`` are oldest first."""
    before = F.size(F.filter(answers, lambda answer: answer["fetched_at"] <= time))
    return F.get(answers, F.greatest(before - 1, F.lit(0)))


def metadata_as_watched(history: DataFrame, video_items: DataFrame, channel_items: DataFrame) -> DataFrame:
    """The video and channel metadata of each history row as the catalogue gave it at the row's time.

    The answer for the row's video is the last one fetched by then, or the first one if all came later; the
    same holds for the channel that this answer names. An id's few answers travel as one array, so an as-of
    lookup is an equi-join on the id. Rows without an answer have nulls. ``differs`` tells whether any of the six
    columns is not what the history holds. ``history`` needs its source columns.
    """
    videos = video_answers(video_items).withColumnRenamed("video_id", "_video_key")
    channels = channel_answers(channel_items).withColumnRenamed("channel_id", "_channel_key")
    row = (F.col("src_file"), F.col("src_pos"))
    stored = F.struct(
        "category_id", "video_thumbnail_url", "channel_id", "channel_image_url", "channel_country",
        F.col("video_duration_seconds").cast("bigint").alias("video_duration_seconds"))
    video = (history.select("person", "activity_hash", "time", "src_file", "src_pos", stored.alias("stored"),
                            spread_null_key(F.col("video_id"), *row).alias("_video_key"))
             .join(videos, "_video_key", "left")
             .withColumn("video", _known_at(F.col("answers"), F.col("time"))).drop("answers"))
    both = (video.withColumn("_channel_key", spread_null_key(F.col("video.channel_id"), *row))
            .join(channels, "_channel_key", "left")
            .withColumn("channel", _known_at(F.col("answers"), F.col("time"))))
    known = both.select(
        "person", "activity_hash", "stored", F.col("video.category_id").alias("category_id"),
        F.col("video.thumbnail_url").alias("video_thumbnail_url"),
        F.col("video.channel_id").alias("channel_id"), F.col("channel.image_url").alias("channel_image_url"),
        F.col("channel.country").alias("channel_country"),
        iso_duration_seconds(F.col("video.duration_text")).alias("video_duration_seconds"))
    columns = known.columns[3:]
    return known.select("person", "activity_hash", *columns,
                        (~F.equal_null("stored", F.struct(*columns))).alias("differs"))
