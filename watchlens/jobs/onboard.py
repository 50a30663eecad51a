"""Onboarding: from landed export files to a loaded history, with a report per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.functions.slugs import is_valid_slug, normalized_slug
from watchlens.jobs.loads import enrich_rows, load_checked
from watchlens.operators.filters import watched_videos
from watchlens.operators.normalize import normalize
from watchlens.operators.validate import with_reasons
from watchlens.session import stage, staging
from watchlens.sources.exports import read_activity
from watchlens.sources.landed_files import check_landed_files, export_entries, path_person
from watchlens.store.archive import write_activity_archive
from watchlens.store.history import read_history

COUNTS = ["rows_read", "rows_rejected", "rows_inserted", "videos"]


def onboard_people(spark: SparkSession, files: DataFrame, video_items: DataFrame, channel_items: DataFrame,
                   categories: DataFrame, store: str, archive_path: str) -> DataFrame:
    """Check landed files, then enrich, archive and load the sound ones; returns what arrived per person.

    Files that the check refuses go to the quarantine with its verdict as the reason and stop no other file. The
    report has a row for every valid person with a file: files, files_refused, rows_read, rows_rejected,
    rows_inserted by this run, and the videos, first_time and last_time of their whole stored history. Running the
    job again inserts nothing.
    """
    with staging(spark) as keep:
        verdicts = keep(check_landed_files(files).select(
            F.col("file_path").alias("export_file"), path_person(F.col("file_path")).alias("person"), "verdict"),
            "file-verdicts")
        refused = verdicts.where("verdict != 'ok'").select(
            "export_file", F.lit(None).cast("int").alias("entry_pos"), "person", F.array("verdict").alias("reasons"))
        sound = files.join(verdicts.where("verdict = 'ok'"), F.col("file_path") == F.col("export_file"), "left_semi")
        enriched = keep(enrich_rows(read_activity(export_entries(sound)), video_items, channel_items), "onboarded")
        write_activity_archive(spark, enriched, archive_path, mode="append", keep=keep)
        landed = files.groupBy(F.col("file_path").alias("export_file")).agg(F.min("landed_at").alias("landed_at"))
        loaded = load_checked(spark, with_reasons(normalize(enriched), categories), landed, None, store,
                              on_invalid="drop", refused=refused)
        slug = normalized_slug(F.col("person"))
        people = verdicts.where(is_valid_slug(slug)).groupBy(slug.alias("person")).agg(
            F.count("*").alias("files"), F.count_if(F.col("verdict") != "ok").alias("files_refused"))
        history = read_history(spark, store)
        spans = history.groupBy("person").agg(F.min("time_eat").alias("first_time"),
                                              F.max("time_eat").alias("last_time"))
        videos = watched_videos(history).groupBy("person").agg(F.count("*").alias("videos"))
        return stage(spark, people.join(loaded, "person", "left").join(spans, "person", "left")
                     .join(videos, "person", "left").na.fill(0, COUNTS)
                     .select("person", "files", "files_refused", *COUNTS, "first_time", "last_time"), "onboarding")
