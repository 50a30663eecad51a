"""Enrichment: video ids from URLs, then a two-hop lookup of video and channel metadata.

The catalogue answers stand in for a web service: the lookups are plain left joins, so every
activity keeps its row whether or not the catalogue knows the video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions.text import video_id_from_url
from watchlens.operators.joins import spread_null_key

ENTRIES_PER_TASK = 250_000  # that a task can sort in memory, with their texts


def tag_video_ids(rows: DataFrame) -> DataFrame:
    """Add ``video_id`` for watch-history entries whose URL carries an 11-character id."""
    return rows.withColumn(
        "video_id", F.when(F.col("watch_control"), video_id_from_url(F.col("title_url"))))


def with_entry_key(tagged: DataFrame) -> DataFrame:
    """Add ``entry_key``, which all copies of an entry share and which is the ``video_id`` where there is one.

    Rows dealt out by it meet both their metadata and their copies, so one shuffle serves the lookup and the
    removal of repeated entries. The key reads what the idempotency key covers after the time, as some copies
    may lack the control that makes an id count.
    """
    entry = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in ("title_url", "title")])
    return tagged.withColumn("entry_key", spread_null_key(
        video_id_from_url(entry), F.xxhash64("time_text", entry)))


def enrich_activity(tagged: DataFrame, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach video metadata by id, and channel metadata by the video's channel id.

    The two dimensions are joined first, so the much larger activities are shuffled once.
    A video hit copies all four video fields, nulls included; a miss leaves all six metadata
    columns null. The row count never changes because both dimensions have one row per id.
    ``video_found`` and ``channel_found`` record the hits for coverage reports. Rows that have an
    ``entry_key`` are dealt out by it and keep it. They are counted first: where the session's shuffle
    partitions are too few for a task to sort its rows in memory, both sides are dealt into more.
    """
    video_side = videos.select(
        F.col("video_id").alias("_video_key"),
        spread_null_key(F.col("channel_id"), F.col("video_id")).alias("_channel_key"),
        F.col("category_id"),
        F.col("thumbnail_url").alias("video_thumbnail_url"),
        F.col("channel_id"),
        F.col("duration_text").alias("video_duration"),
        F.lit(True).alias("video_found"))
    channel_side = channels.select(
        F.col("channel_id").alias("_channel_key"),
        F.col("image_url").alias("channel_image_url"),
        F.col("country").alias("channel_country"),
        F.lit(True).alias("channel_found"))
    metadata = video_side.join(channel_side, "_channel_key", "left").drop("_channel_key")
    if "entry_key" in tagged.columns:
        parts = -(-tagged.count() // ENTRIES_PER_TASK)
        if parts > int(tagged.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            tagged = tagged.repartition(parts, "entry_key")
            metadata = metadata.repartition(parts, "_video_key")
        enriched = tagged.join(metadata, (F.col("entry_key") == F.col("_video_key"))
                               & F.col("video_id").isNotNull(), "left").drop("_video_key")
    else:
        video_key = spread_null_key(F.col("video_id"), F.col("src_file"), F.col("src_pos"))
        enriched = (tagged.withColumn("_video_key", video_key)
                    .join(metadata, "_video_key", "left").drop("_video_key"))
    return enriched.withColumns({
        "video_found": F.coalesce("video_found", F.lit(False)),
        "channel_found": F.coalesce("channel_found", F.lit(False)),
    })


ENRICHED_COLUMNS = ["src_file", "src_pos", "person", "video_id", "category_id",
                    "video_thumbnail_url", "channel_id", "channel_image_url", "channel_country",
                    "video_duration"]


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Per person: watch records, distinct videos, and how many the lookups resolved."""
    return enriched.groupBy("person").agg(
        F.count("video_id").alias("watch_records"),
        F.count_distinct("video_id").alias("distinct_videos"),
        F.count_distinct(F.when(F.col("video_found"), F.col("video_id"))).alias("videos_resolved"),
        F.count_distinct(F.when(F.col("video_found") & F.col("channel_found"),
                                F.col("channel_id"))).alias("channels_resolved"),
        F.count_if(F.col("video_found")).alias("records_enriched"))


def lookup_worklist(tagged: DataFrame, videos: DataFrame, batch_size: int = 50,
                    buckets: int = 4096) -> DataFrame:
    """Distinct video ids to look up, and the distinct channel ids of the videos found.

    Ids are numbered densely per kind without a global sort: each id falls in a hash bucket,
    is numbered within it, and the bucket's offset comes from a table of per-bucket counts with
    at most ``2 * buckets`` rows. ``batch`` is the dense number divided by ``batch_size``.
    """
    video_ids = (tagged.select(F.col("video_id").alias("id")).filter(F.col("id").isNotNull())
                 .distinct())
    channel_ids = (video_ids.join(videos, video_ids["id"] == videos["video_id"], "inner")
                   .select(F.col("channel_id").alias("id")).filter(F.col("id").isNotNull())
                   .distinct())
    work = (video_ids.withColumn("kind", F.lit("video"))
            .unionByName(channel_ids.withColumn("kind", F.lit("channel")))
            .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets))))
    counts = work.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("kind").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("kind", "bucket",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = work.withColumn(
        "n_in_bucket", F.row_number().over(Window.partitionBy("kind", "bucket").orderBy("id")))
    # One row per (kind, bucket): at most 2 * buckets rows whatever the data, so broadcasting
    # it needs no size check (a check would compute the whole worklist once more).
    return (numbered.join(F.broadcast(offsets), ["kind", "bucket"])
            .select("kind", "id",
                    F.floor((F.col("offset") + F.col("n_in_bucket") - 1) / batch_size)
                    .cast("bigint").alias("batch")))
