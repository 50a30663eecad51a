"""Batch load jobs over a store folder.

A store holds ``history`` (partitioned by local year), ``bookmarks`` (one folder per
version), ``quarantine`` and ``reports`` (one folder per load). The order within a load is
fixed: validate, quarantine, append history, then bookmarks, then the report, so a crash at
any point is repaired by running the same load again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.operators.enrich import enrich_activity, enrichment_coverage, tag_video_ids, with_entry_key
from watchlens.operators.incremental import new_since_bookmark, new_since_earlier_exports
from watchlens.operators.normalize import normalize, numbered_copies
from watchlens.operators.validate import passing_rows, validation_rejects, with_reasons
from watchlens.schemas import BOOKMARKS, ENRICHED_ENTRY, HISTORY_COLUMNS
from watchlens.session import staging
from watchlens.sources.catalogue import channel_dimension, video_dimension
from watchlens.sources.exports import read_activity, slug_rejects
from watchlens.sources.landed_files import broken_files, export_entries
from watchlens.sources.sync_state import bookmarks_from_sync_state
from watchlens.store.archive import write_activity_archive
from watchlens.store.bookmarks import advance_bookmarks, read_bookmarks, write_bookmarks
from watchlens.store.history import KEY, STORED_HISTORY, append_history, first_per_key, read_history


class InvalidRowsError(ValueError):
    """Raised before any write when validation rejects rows and the mode is ``fail``."""


def _load_id() -> str:
    return uuid.uuid4().hex[:16]


def _landed(export_files: DataFrame) -> DataFrame:
    return export_files.select(F.col("export_file").alias("src_file"), "landed_at")


def write_quarantine(rejects: DataFrame, store: str, load_id: str) -> None:
    """Append refused rows with their reasons under the load's folder."""
    (rejects.select("export_file", "entry_pos", "person", "reasons")
     .write.mode("append").parquet(f"{store.rstrip('/')}/quarantine/load={load_id}"))


def _previous_bookmarks(spark: SparkSession, store: str,
                        sync_state: DataFrame | None) -> DataFrame:
    stored = read_bookmarks(spark, store)
    if stored is not None:
        return stored
    if sync_state is None:
        return spark.createDataFrame([], BOOKMARKS)
    return bookmarks_from_sync_state(sync_state)


def load_checked(spark: SparkSession, checked: DataFrame, export_files: DataFrame,
                 sync_state: DataFrame | None, store: str, on_invalid: str = "fail",
                 refused: DataFrame | None = None) -> DataFrame:
    """Validate, quarantine, append, move bookmarks and report one batch of checked rows.

    ``checked`` is normalised rows with ``reasons``. With ``on_invalid='fail'`` the job stops
    before any write if a row breaks a rule; ``'drop'`` quarantines those rows instead.
    ``refused`` adds rows refused earlier (invalid slugs) to the quarantine. Returns the load
    report read back from the store: rows read, rejected, inserted, skipped, table size.
    """
    if on_invalid not in ("fail", "drop"):
        raise ValueError(f"on_invalid must be 'fail' or 'drop', not {on_invalid!r}")
    load_id = _load_id()
    with staging(spark) as keep:
        # Refused rows are numbered apart, so that the first sound copy of an entry is its first.
        batch = keep(numbered_copies(checked, export_files, F.size("reasons") == 0).select(
            *HISTORY_COLUMNS, "src_file", "src_pos", "person_raw", "reasons", "copy"), "load-batch")
        rejects = validation_rejects(batch)
        if on_invalid == "fail" and not rejects.isEmpty():
            raise InvalidRowsError("rows break the history constraints; see validate_history")
        write_quarantine(rejects if refused is None else rejects.unionByName(refused), store,
                         load_id)
        previous = _previous_bookmarks(spark, store, sync_state)
        inserted = append_history(
            spark, passing_rows(batch).where("copy = 1"), store, keep, distinct=True)
        write_bookmarks(spark, advance_bookmarks(read_history(spark, store), previous), store)
        return _write_report(spark, batch, inserted, store, load_id)


def _write_report(spark: SparkSession, batch: DataFrame, inserted: DataFrame, store: str,
                  load_id: str) -> DataFrame:
    read = batch.groupBy("person").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.size("reasons") > 0).alias("rows_rejected"))
    added = inserted.groupBy("person").agg(F.count(F.lit(1)).alias("rows_inserted"))
    table = (read_history(spark, store).join(read.select("person"), "person", "left_semi")
             .groupBy("person").agg(F.count(F.lit(1)).alias("table_rows")))
    report = (read.join(added, "person", "left").join(table, "person", "left")
              .select("person", "rows_read", "rows_rejected",
                      F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
                      (F.col("rows_read") - F.col("rows_rejected")
                       - F.coalesce("rows_inserted", F.lit(0))).cast("bigint").alias("rows_skipped"),
                      F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows")))
    path = f"{store.rstrip('/')}/reports/load={load_id}"
    report.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def enrich_rows(rows: DataFrame, video_items: DataFrame, channel_items: DataFrame) -> DataFrame:
    """Tag video ids and attach the latest catalogue metadata."""
    return enrich_activity(tag_video_ids(rows), video_dimension(video_items),
                           channel_dimension(channel_items))


def first_load(spark: SparkSession, activity_export: DataFrame, export_files: DataFrame,
               video_items: DataFrame, channel_items: DataFrame, categories: DataFrame,
               sync_state: DataFrame, store: str, on_invalid: str = "fail") -> DataFrame:
    """Read, enrich, normalise, validate and load every export; returns the load report.

    The old bookmark is ignored when choosing rows, so late rows are picked up.
    """
    rows = with_entry_key(tag_video_ids(read_activity(activity_export)))
    enriched = enrich_activity(rows, video_dimension(video_items), channel_dimension(channel_items))
    checked = with_reasons(normalize(enriched), categories)
    return load_checked(spark, checked, export_files, sync_state, store, on_invalid,
                        refused=slug_rejects(activity_export))


def full_load(spark: SparkSession, archive: DataFrame, export_files: DataFrame,
              categories: DataFrame, sync_state: DataFrame, store: str,
              on_invalid: str = "fail") -> DataFrame:
    """Load already-enriched archive rows: normalise, validate, append, bookmarks, report."""
    checked = with_reasons(normalize(archive), categories)
    return load_checked(spark, checked, export_files, sync_state, store, on_invalid)


def load_enriched_files(spark: SparkSession, files: DataFrame, categories: DataFrame, store: str,
                        sync_state: DataFrame | None = None,
                        on_invalid: str = "drop") -> DataFrame:
    """Load landed JSON files whose entries an earlier enrichment completed; returns the load report.

    The metadata is taken as it stands, without a lookup; a category id may be text or a number.
    Broken files, invalid slugs and refused rows go to the quarantine.
    """
    raw = export_entries(files, ENRICHED_ENTRY)
    rows = read_activity(
        raw, F.col("videoId").alias("video_id"), F.col("categoryId").alias("category_id"),
        F.col("videoThumbnailUrl").alias("video_thumbnail_url"),
        F.col("channelId").alias("channel_id"), F.col("channelImageUrl").alias("channel_image_url"),
        F.col("channelCountry").alias("channel_country"),
        F.col("videoDuration").alias("video_duration"))
    return load_checked(spark, with_reasons(normalize(rows), categories),
                        files.select(F.col("file_path").alias("export_file"), "landed_at"),
                        sync_state, store, on_invalid,
                        refused=slug_rejects(raw).unionByName(broken_files(files)))


def incremental_load(spark: SparkSession, activity_export: DataFrame, export_files: DataFrame,
                     video_items: DataFrame, channel_items: DataFrame, categories: DataFrame,
                     sync_state: DataFrame, store: str, archive_path: str,
                     on_invalid: str = "drop", write_report: bool = True,
                     export_by_export: bool = False) -> DataFrame | None:
    """Enrich, archive and load only rows newer than each person's bookmark.

    Bookmarks come from the store, or from the sync state before the store has any. They move to
    the latest passing row of the delta, so that a load repeated after a crash moves them as far
    as an unbroken one. With ``export_by_export`` the result is that of one load per export, in
    landing order. An empty delta writes nothing but the entries of invalid slugs, which always reach the
    quarantine. Returns per valid person: delta rows,
    rejected, inserted, skipped and the new bookmark (None when ``write_report`` is false).
    """
    rows = read_activity(activity_export)
    people = rows.select("person").distinct()
    previous = _previous_bookmarks(spark, store, sync_state)
    delta = enrich_rows(new_since_bookmark(rows, previous), video_items, channel_items)
    with staging(spark) as keep:
        checked = keep(with_reasons(normalize(delta), categories), "delta")
        if export_by_export:
            checked = keep(new_since_earlier_exports(checked, export_files), "delta-by-export")
        refused = slug_rejects(activity_export)
        if checked.isEmpty():
            if not refused.isEmpty():
                write_quarantine(refused, store, _load_id())
            return (people.join(previous, "person", "left").select(
                "person", *[F.lit(0).cast("bigint").alias(name) for name in (
                    "delta_rows", "rows_rejected", "rows_inserted", "rows_skipped")],
                F.col("last_synced_time").alias("new_bookmark")) if write_report else None)
        rejects = validation_rejects(checked)
        if on_invalid == "fail" and not rejects.isEmpty():
            raise InvalidRowsError("rows break the history constraints; see validate_history")
        write_activity_archive(spark, checked, archive_path, mode="append", keep=keep)
        load_id = _load_id()
        write_quarantine(rejects.unionByName(refused), store, load_id)
        passing = passing_rows(checked)
        inserted = append_history(
            spark, passing.join(_landed(export_files), "src_file", "left"), store, keep)
        latest = passing.groupBy("person").agg(F.max("time").alias("_latest"))
        moved = previous.join(latest, "person", "full_outer").select(
            "person", F.greatest("_latest", "last_synced_time").alias("last_synced_time"))
        write_bookmarks(spark, moved, store)
        if not write_report:
            return None
        return _write_delta_report(spark, people, checked, inserted, store, load_id)


def _write_delta_report(spark: SparkSession, people: DataFrame, checked: DataFrame,
                        inserted: DataFrame, store: str, load_id: str) -> DataFrame:
    counts = checked.groupBy("person").agg(
        F.count(F.lit(1)).alias("delta_rows"),
        F.count_if(F.size("reasons") > 0).alias("rows_rejected"))
    added = inserted.groupBy("person").agg(F.count(F.lit(1)).alias("rows_inserted"))
    filled = (people.join(counts, "person", "left").join(added, "person", "left")
              .na.fill(0, ["delta_rows", "rows_rejected", "rows_inserted"])
              .join(read_bookmarks(spark, store), "person", "left"))
    skipped = F.col("delta_rows") - F.col("rows_rejected") - F.col("rows_inserted")
    report = filled.select("person", "delta_rows", "rows_rejected", "rows_inserted",
                           skipped.alias("rows_skipped"),
                           F.col("last_synced_time").alias("new_bookmark"))
    path = f"{store.rstrip('/')}/reports/load={load_id}"
    report.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def enrich_exports(spark: SparkSession, activity_export: DataFrame, video_items: DataFrame,
                   channel_items: DataFrame, archive_path: str,
                   coverage_path: str) -> DataFrame:
    """Enrichment job: tag, look up and write the archive (full run) and its coverage.

    Lookup misses are not errors; they leave metadata null and show in the coverage table.
    Returns the archive read back.
    """
    enriched = enrich_rows(read_activity(activity_export), video_items, channel_items)
    archive = write_activity_archive(spark, enriched, archive_path, mode="overwrite")
    enrichment_coverage(archive).write.mode("overwrite").parquet(coverage_path)
    return archive


def backfill_content_type(spark: SparkSession, old_store_path: str, archive: DataFrame,
                          export_files: DataFrame, categories: DataFrame,
                          out_path: str) -> DataFrame:
    """Fill ``content_type`` of history rows stored before that column existed.

    The old table is read with the current schema, so the missing column reads as null. The
    archive yields each key's content type from its first occurrence, as the history load
    would have chosen it; stored rows without an archive match keep null.
    """
    old = spark.read.schema(STORED_HISTORY).parquet(old_store_path)
    passing = passing_rows(with_reasons(normalize(archive), categories))
    derived = (first_per_key(passing.join(_landed(export_files), "src_file", "left"))
               .select(*KEY, F.col("content_type").alias("_derived_type")))
    # A key has one year. Without it here, the archive's rows lie right for this join already.
    filled = (old.join(derived, KEY, "left")
              .withColumn("content_type", F.coalesce("content_type", "_derived_type"))
              .select(*STORED_HISTORY.names))
    filled.write.mode("error").option("compression", "zstd").partitionBy("year").parquet(out_path)
    return spark.read.schema(STORED_HISTORY).parquet(out_path)
