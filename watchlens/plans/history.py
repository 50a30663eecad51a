"""Lazy plans from a folder of input tables to enriched rows, checked rows and history.

Every report entry point starts here, so a report reads the raw tables and its work grows with
them. Nothing is collected; each function returns one logical plan for Catalyst to optimise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlens.operators.enrich import enrich_activity, tag_video_ids, with_entry_key
from watchlens.operators.filters import watched_videos
from watchlens.operators.normalize import build_history, normalize
from watchlens.operators.validate import passing_rows, with_reasons
from watchlens.sources.catalogue import channel_dimension, video_dimension
from watchlens.sources.exports import read_activity
from watchlens.sources.tables import read_table


def activity_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export rows of valid people, flattened."""
    return read_activity(read_table(spark, root, "activity_export"))


def tagged_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with their video ids."""
    return tag_video_ids(activity_from_tables(spark, root))


def dimensions_from_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The video and channel dimensions from the catalogue answers."""
    return (video_dimension(read_table(spark, root, "video_items")),
            channel_dimension(read_table(spark, root, "channel_items")))


def enriched_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with video and channel metadata."""
    videos, channels = dimensions_from_tables(spark, root)
    return enrich_activity(tagged_from_tables(spark, root), videos, channels)


def checked_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows, before de-duplication, with the rules each breaks."""
    return with_reasons(normalize(enriched_from_tables(spark, root)),
                        read_table(spark, root, "category_list"))


def history_from_tables(spark: SparkSession, root: str, keep_source: bool = False) -> DataFrame:
    """The de-duplicated history table, as a full load would store it.

    Entries are shuffled once, for the lookup and the removal of repeated ones.
    """
    files = read_table(spark, root, "export_files")
    enriched = enrich_activity(with_entry_key(tagged_from_tables(spark, root)),
                               *dimensions_from_tables(spark, root))
    checked = with_reasons(normalize(enriched), categories_from_tables(spark, root))
    return build_history(passing_rows(checked), files, keep_source=keep_source)


def watched_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The watched-video subset of the history."""
    return watched_videos(history_from_tables(spark, root))


def categories_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension."""
    return read_table(spark, root, "category_list")
