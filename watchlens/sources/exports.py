"""Activity exports: one row per element of a person's export file.

An export is a JSON array, newest entry first. The tabular layout used throughout has one row
per element with its ``export_file`` and 0-based ``entry_pos``, which together name the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.functions.slugs import is_valid_slug, normalized_slug
from watchlens.schemas import AD_MARKER, WATCH_HISTORY_CONTROL
from watchlens.sources.landed_files import export_entries, landed_texts

ACTIVITY_COLUMNS = ["person", "src_file", "src_pos", "header", "title", "title_url", "time_text",
                    "channel_name", "channel_url", "is_ad", "watch_control"]


def read_export_json(spark: SparkSession, path: str) -> DataFrame:
    """Read export files laid out as ``person=<slug>/<name>.json`` under ``path``.

    Each file is one UTF-8 JSON array and is read whole, so a file is one task and must stay below
    2 GB; parallelism comes from having many files. The result has the ``activity_export`` layout.
    """
    return export_entries(landed_texts(spark.read, path))


def with_person(raw: DataFrame) -> DataFrame:
    """Add the normalised slug, its validity and the raw spelling."""
    slug = normalized_slug(F.col("person"))
    return raw.withColumns({
        "person_raw": F.col("person"),
        "person": slug,
        "slug_valid": is_valid_slug(slug),
    })


def _first_subtitle(field: str) -> Column:
    return F.get(F.col("subtitles"), 0)[field]


def entry_columns(raw: DataFrame, *more: Column) -> DataFrame:
    """Flatten one export row into the typed columns the loaders use, and add ``more``."""
    return raw.select(
        "person", "person_raw",
        F.col("export_file").alias("src_file"),
        F.col("entry_pos").alias("src_pos"),
        "header", "title",
        F.col("titleUrl").alias("title_url"),
        F.col("time").alias("time_text"),
        _first_subtitle("name").alias("channel_name"),
        _first_subtitle("url").alias("channel_url"),
        F.coalesce(F.exists("details", lambda d: d["name"] == AD_MARKER), F.lit(False))
        .alias("is_ad"),
        F.coalesce(F.array_contains("activityControls", WATCH_HISTORY_CONTROL), F.lit(False))
        .alias("watch_control"),
        *more,
    )


def read_activity(raw: DataFrame, *more: Column) -> DataFrame:
    """Rows of people with a valid slug, flattened; repeated entries are all kept.

    ``person_raw`` keeps the spelling as exported so that later rejections can name it.
    """
    return entry_columns(with_person(raw).filter("slug_valid"), *more)


def slug_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose person slug is invalid, for the quarantine."""
    return (with_person(raw).filter(~F.col("slug_valid"))
            .select("export_file", "entry_pos", F.col("person_raw").alias("person"),
                    F.array(F.lit("person")).alias("reasons")))


def combine_people(raw: DataFrame) -> DataFrame:
    """One row per normalised slug: validity, raw spellings, export files and entries.

    Equal entries of two people stay apart because every count is per person.
    """
    return (with_person(raw).groupBy("person")
            .agg(F.bool_or("slug_valid").alias("valid"),
                 F.count_distinct("person_raw").alias("spellings"),
                 F.count_distinct("export_file").alias("exports"),
                 F.count(F.lit(1)).alias("entries")))
