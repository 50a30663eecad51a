"""Runnable jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables (one Parquet table per
name: ``activity_export``, ``export_files``, ``video_items``, ``channel_items``,
``sync_state``, ``category_list``, ``category_updates``) and returns one DataFrame. Reports
build the history from the raw tables as a full load would; jobs that write do so in a fresh
folder under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.jobs import loads
from watchlens.operators.enrich import ENRICHED_COLUMNS, enrichment_coverage, lookup_worklist
from watchlens.operators.filters import slice_dimensions, slice_time
from watchlens.operators.incremental import new_since_bookmark
from watchlens.operators.normalize import (classify_activity, classify_content, key_activity,
                                           localize_activity, normalize_durations)
from watchlens.operators.validate import validate_history, validation_rejects
from watchlens.operators.as_watched import metadata_as_watched
from watchlens.jobs.forget import forget_people, stored_people
from watchlens.jobs.lookups import lookup_runs
from watchlens.jobs.month_summaries import distincts_for_months, write_month_summaries
from watchlens.jobs.onboard import onboard_people
from watchlens.jobs.respelled import merge_respelled_entries
from watchlens.jobs.retry import retry_quarantine
from watchlens.jobs.rezone import rezone_history
from watchlens.plans import audience, audits, channels, overview, rankings, sittings
from watchlens.plans.history import (activity_from_tables, categories_from_tables,
                                     checked_from_tables, dimensions_from_tables,
                                     enriched_from_tables, history_from_tables,
                                     tagged_from_tables, watched_from_tables)
from watchlens.schemas import HISTORY_COLUMNS
from watchlens.session import scratch_path, stage
from watchlens.sources import catalogue, categories, exports, landed_files
from watchlens.sources.sync_state import bookmarks_from_sync_state
from watchlens.sources.tables import read_table
from watchlens.store.history import read_history

PROFILE_COLUMNS = [*rankings.TRIPLE, "channel_country", "category_id", "video_id", "video_duration_seconds",
                   "video_thumbnail_url", "title", "title_url", "time_eat"]


def staged_watched(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the watched videos, written once under the checkpoint folder and read back.

    Reports that read the watched set in several branches use this: each branch prunes
    different columns, so Spark cannot share one computation of the history between them,
    and would otherwise rebuild it from the raw tables once per branch.
    """
    return stage(spark, watched_from_tables(spark, root).select("person", *columns), "watched")


def staged_history(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the history, written once under the checkpoint folder and read back."""
    return stage(spark, history_from_tables(spark, root).select("person", *columns), "history")


# Ingest and enrichment.


def read_activity_run(spark: SparkSession, root: str) -> DataFrame:
    """Every export row of a valid person with its source file and position.

    Rows of invalid slugs are written to a quarantine table first.
    """
    raw = read_table(spark, root, "activity_export")
    exports.slug_rejects(raw).write.mode("error").parquet(scratch_path(spark, "quarantine"))
    return exports.read_activity(raw).select(*exports.ACTIVITY_COLUMNS)


def combine_people_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalised person slug with validity, spellings, exports and entries."""
    return exports.combine_people(read_table(spark, root, "activity_export"))


def tag_video_ids_run(spark: SparkSession, root: str) -> DataFrame:
    """The video id of each watch-history row, null elsewhere."""
    return tagged_from_tables(spark, root).select("src_file", "src_pos", "person", "video_id")


def video_dimension_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per video id from the latest catalogue answer."""
    return catalogue.video_dimension(read_table(spark, root, "video_items"))


def channel_dimension_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per channel id from the latest catalogue answer."""
    return catalogue.channel_dimension(read_table(spark, root, "channel_items"))


def metadata_refetch_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose catalogue answer changed between the first and last fetch."""
    return catalogue.metadata_refetch_changes(read_table(spark, root, "video_items"))


def lookup_worklist_run(spark: SparkSession, root: str) -> DataFrame:
    """Distinct video and channel ids to look up, in batches of at most 50."""
    videos, _ = dimensions_from_tables(spark, root)
    return lookup_worklist(tagged_from_tables(spark, root), videos)


def enrich_activity_run(spark: SparkSession, root: str) -> DataFrame:
    """Every tagged row with its video and channel metadata."""
    return enriched_from_tables(spark, root).select(*ENRICHED_COLUMNS)


def enrichment_coverage_run(spark: SparkSession, root: str) -> DataFrame:
    """Per person, how many watch records and videos the lookups resolved."""
    return enrichment_coverage(enriched_from_tables(spark, root))


def upsert_categories_run(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension after the update feed, written and read back."""
    updated = categories.upsert_categories(read_table(spark, root, "category_list"),
                                           read_table(spark, root, "category_updates"))
    path = scratch_path(spark, "categories")
    updated.write.mode("error").parquet(path)
    return spark.read.schema(updated.schema).parquet(path)


# Normalisation stages.


def key_activity_run(spark: SparkSession, root: str) -> DataFrame:
    """The idempotency key of every export row."""
    return (key_activity(activity_from_tables(spark, root))
            .select("src_file", "src_pos", "person", "activity_hash"))


def classify_activity_run(spark: SparkSession, root: str) -> DataFrame:
    """The verb of every export row."""
    return (classify_activity(activity_from_tables(spark, root))
            .select("src_file", "src_pos", "activity_type"))


def classify_content_run(spark: SparkSession, root: str) -> DataFrame:
    """The content type and title-only shorts flag of every export row."""
    return (classify_content(activity_from_tables(spark, root))
            .select("src_file", "src_pos", "content_type", "is_short"))


def localize_activity_run(spark: SparkSession, root: str) -> DataFrame:
    """The parsed instant and East Africa wall clock of every export row."""
    return (localize_activity(activity_from_tables(spark, root))
            .select("src_file", "src_pos", "time", "time_eat"))


def normalize_durations_run(spark: SparkSession, root: str) -> DataFrame:
    """Video length in seconds of every enriched row."""
    return (normalize_durations(enriched_from_tables(spark, root))
            .select("src_file", "src_pos", "video_duration_seconds"))


def validate_history_run(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows that break a history constraint, with reasons.

    The rejected rows are written to a quarantine table, which is returned read back.
    """
    path = scratch_path(spark, "quarantine")
    rejects = validate_history(checked_from_tables(spark, root))
    rejects.write.mode("error").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def build_history_run(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated history table, written as Parquet partitioned by local year."""
    path = scratch_path(spark, "history")
    history = history_from_tables(spark, root).withColumn("year", F.year("time_eat"))
    history.write.mode("error").option("compression", "zstd").partitionBy("year").parquet(path)
    return (spark.read.schema(history.schema).parquet(path)
            .select("person", *HISTORY_COLUMNS[1:]))


def watched_videos_run(spark: SparkSession, root: str) -> DataFrame:
    """The watched-video subset of the history."""
    return watched_from_tables(spark, root).select(
        "person", "activity_hash", "time_eat", "video_id", "channel_id", "channel_name",
        "category_id", "channel_country", "video_duration_seconds")


def slice_time_run(spark: SparkSession, root: str) -> DataFrame:
    """History rows of February 2024, local time."""
    return (slice_time(history_from_tables(spark, root), year=2024, date_from="2024-02-01",
                       date_to="2024-02-29")
            .select("person", "activity_hash", "time_eat"))


def slice_dimensions_run(spark: SparkSession, root: str) -> DataFrame:
    """History rows of music videos from Kenyan and Nigerian channels."""
    return (slice_dimensions(history_from_tables(spark, root), category="10",
                             countries=["KE", "NG"])
            .select("person", "activity_hash", "category_id", "channel_country"))


def quarantine_rejects_run(spark: SparkSession, root: str) -> DataFrame:
    """Every row a load refuses (bad slug or broken constraint), written and read back."""
    refused = (exports.slug_rejects(read_table(spark, root, "activity_export"))
               .unionByName(validation_rejects(checked_from_tables(spark, root))))
    path = scratch_path(spark, "quarantine")
    refused.write.mode("error").parquet(path)
    return spark.read.schema(refused.schema).parquet(path)


# Overview reports.


def headline_stats_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.headline_stats(history_from_tables(spark, root))


def content_mix_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.content_mix(history_from_tables(spark, root))


def videos_per_day_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.videos_per_day(staged_history(
        spark, root, "activity_type", "content_type", "time_eat"))


def watch_time_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.watch_time(watched_from_tables(spark, root))


def duration_coverage_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.duration_coverage(history_from_tables(spark, root))


def region_share_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.region_share(history_from_tables(spark, root))


def watch_trend_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.watch_trend(watched_from_tables(spark, root))


def time_patterns_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.time_patterns(watched_from_tables(spark, root))


def hour_heatmap_run(spark: SparkSession, root: str) -> DataFrame:
    return overview.hour_heatmap(watched_from_tables(spark, root))


# Channel reports.


def channel_summary_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_summary(watched_from_tables(spark, root))


def channel_monthly_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_monthly(watched_from_tables(spark, root))


def channel_hourly_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_hourly(watched_from_tables(spark, root))


def channel_rank_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_rank(watched_from_tables(spark, root))


def channel_categories_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_categories(watched_from_tables(spark, root),
                                       categories_from_tables(spark, root))


def channel_top_videos_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_top_videos(watched_from_tables(spark, root))


def channel_profile_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_profile(staged_watched(spark, root, *PROFILE_COLUMNS),
                                    categories_from_tables(spark, root))


def channel_search_run(spark: SparkSession, root: str) -> DataFrame:
    """Channels whose name contains ``hd``, any case."""
    return channels.channel_search(watched_from_tables(spark, root), q="hd", limit=30)


def channel_renames_run(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_renames(staged_watched(
        spark, root, "channel_id", "channel_name", "time_eat"))


# Rankings.


def top_channels_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_channels(watched_from_tables(spark, root))


def top_categories_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_categories(watched_from_tables(spark, root),
                                   categories_from_tables(spark, root))


def category_channels_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.category_channels(watched_from_tables(spark, root))


def top_countries_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_countries(watched_from_tables(spark, root))


def country_channels_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.country_channels(watched_from_tables(spark, root))


def most_replayed_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.most_replayed(watched_from_tables(spark, root))


def music_videos_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.music_videos(watched_from_tables(spark, root))


def channel_leaderboard_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.channel_leaderboard(staged_watched(spark, root, *rankings.TRIPLE, "category_id", "time_eat"),
                                        categories_from_tables(spark, root))


def music_channels_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.music_channels(staged_watched(
        spark, root, *rankings.TRIPLE, "category_id", "channel_country", "time_eat"))


def monthly_top_channel_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.monthly_top_channel(staged_watched(spark, root, *rankings.TRIPLE, "time_eat"))


def channel_race_run(spark: SparkSession, root: str) -> DataFrame:
    return rankings.channel_race(staged_watched(spark, root, *rankings.TRIPLE, "time_eat"))


# Reports across people.


def channel_audience_run(spark: SparkSession, root: str) -> DataFrame:
    return audience.channel_audience(watched_from_tables(spark, root))


def global_top_videos_run(spark: SparkSession, root: str) -> DataFrame:
    return audience.global_top_videos(watched_from_tables(spark, root))


def approx_distinct_counts_run(spark: SparkSession, root: str) -> DataFrame:
    return audience.approx_distinct_counts(history_from_tables(spark, root))


def approx_channel_audience_run(spark: SparkSession, root: str) -> DataFrame:
    return audience.approx_channel_audience(watched_from_tables(spark, root))


def duration_quantiles_run(spark: SparkSession, root: str) -> DataFrame:
    return audience.duration_quantiles(watched_from_tables(spark, root))


def heavy_hitter_channels_run(spark: SparkSession, root: str) -> DataFrame:
    return audience.heavy_hitter_channels(staged_watched(spark, root, "channel_id"))


# Audits.


def export_overlap_audit_run(spark: SparkSession, root: str) -> DataFrame:
    keyed = localize_activity(key_activity(activity_from_tables(spark, root)))
    return audits.export_overlap_audit(keyed, read_table(spark, root, "export_files"))


def late_row_audit_run(spark: SparkSession, root: str) -> DataFrame:
    timed = localize_activity(activity_from_tables(spark, root)).filter(
        F.col("time").isNotNull())
    return audits.late_row_audit(
        history_from_tables(spark, root, keep_source=True), timed,
        read_table(spark, root, "export_files"),
        bookmarks_from_sync_state(read_table(spark, root, "sync_state")))


# Bookmarks.


def advance_bookmarks_run(spark: SparkSession, root: str) -> DataFrame:
    """Bookmarks moved to each person's latest history instant, written as a new version."""
    from watchlens.store.bookmarks import advance_bookmarks, read_bookmarks, write_bookmarks
    store = scratch_path(spark, "bookmarks")
    moved = advance_bookmarks(history_from_tables(spark, root),
                              bookmarks_from_sync_state(read_table(spark, root, "sync_state")))
    write_bookmarks(spark, moved, store)
    return read_bookmarks(spark, store)


def new_since_bookmark_run(spark: SparkSession, root: str) -> DataFrame:
    return (new_since_bookmark(activity_from_tables(spark, root),
                               bookmarks_from_sync_state(read_table(spark, root, "sync_state")))
            .select("src_file", "src_pos", "person", "time_text"))


# Loads that write a store.


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("activity_export", "export_files", "video_items", "channel_items",
             "category_list", "sync_state")
    return {name: read_table(spark, root, name) for name in names}


def _first_load(spark: SparkSession, root: str, store: str) -> DataFrame:
    t = _inputs(spark, root)
    return loads.first_load(spark, t["activity_export"], t["export_files"], t["video_items"],
                            t["channel_items"], t["category_list"], t["sync_state"], store,
                            on_invalid="drop")


def first_load_run(spark: SparkSession, root: str) -> DataFrame:
    """Full first load of every export into a fresh store; returns the load report."""
    return _first_load(spark, root, scratch_path(spark, "store"))


def load_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The report of a full load into an empty store."""
    return first_load_run(spark, root)


def replay_load_run(spark: SparkSession, root: str) -> DataFrame:
    """The report of running the same first load twice; the second inserts nothing."""
    store = scratch_path(spark, "store")
    _first_load(spark, root, store)
    return _first_load(spark, root, store)


def append_history_run(spark: SparkSession, root: str) -> DataFrame:
    """The store after a full load, read back with each key's source row."""
    store = scratch_path(spark, "store")
    _first_load(spark, root, store)
    return read_history(spark, store).select("person", "activity_hash", "src_file", "src_pos",
                                             "time", "content_type")


def enrich_exports_run(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment job; returns the written archive."""
    base = scratch_path(spark, "enrich")
    t = _inputs(spark, root)
    archive = loads.enrich_exports(spark, t["activity_export"], t["video_items"],
                                   t["channel_items"], f"{base}/archive", f"{base}/coverage")
    return archive.select("person", "src_file", "src_pos",
                          *[c for c in ENRICHED_COLUMNS if c not in ("person", "src_file",
                                                                     "src_pos")])


def write_activity_archive_run(spark: SparkSession, root: str) -> DataFrame:
    """A full archive run, read back."""
    return enrich_exports_run(spark, root).select(
        "person", "src_file", "src_pos", "video_id", "category_id", "channel_id",
        "channel_country", "video_duration")


def full_load_run(spark: SparkSession, root: str) -> DataFrame:
    """Enrich to an archive, then load the archive into a fresh store; returns the report."""
    base = scratch_path(spark, "full")
    t = _inputs(spark, root)
    archive = loads.enrich_exports(spark, t["activity_export"], t["video_items"],
                                   t["channel_items"], f"{base}/archive", f"{base}/coverage")
    return loads.full_load(spark, archive, t["export_files"], t["category_list"],
                           t["sync_state"], f"{base}/store", on_invalid="drop")


def incremental_load_run(spark: SparkSession, root: str) -> DataFrame:
    """One incremental load of every export against the sync-state bookmarks."""
    base = scratch_path(spark, "incremental")
    t = _inputs(spark, root)
    return loads.incremental_load(spark, t["activity_export"], t["export_files"],
                                  t["video_items"], t["channel_items"], t["category_list"],
                                  t["sync_state"], f"{base}/store", f"{base}/archive")


def backfill_content_type_run(spark: SparkSession, root: str) -> DataFrame:
    """Fill the content type of an old history table (stored without it) from the archive."""
    base = scratch_path(spark, "backfill")
    t = _inputs(spark, root)
    old = history_from_tables(spark, root, keep_source=True).drop("content_type")
    (old.withColumn("year", F.year("time_eat")).drop("landed_at")
     .write.mode("error").option("compression", "zstd").partitionBy("year").parquet(f"{base}/old"))
    archive = loads.enrich_exports(spark, t["activity_export"], t["video_items"],
                                   t["channel_items"], f"{base}/archive", f"{base}/coverage")
    filled = loads.backfill_content_type(spark, f"{base}/old", archive, t["export_files"],
                                         t["category_list"], f"{base}/filled")
    return filled.select("person", "activity_hash", "content_type")


def dashboard_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Load every export into a fresh store, then write every dashboard report from it."""
    from watchlens.jobs.dashboard import dashboard_refresh
    base = scratch_path(spark, "dashboard")
    _first_load(spark, root, f"{base}/store")
    return dashboard_refresh(spark, read_history(spark, f"{base}/store"),
                             categories_from_tables(spark, root), f"{base}/reports")


def channel_discovery_run(spark: SparkSession, root: str) -> DataFrame:
    """Channels watched and newly discovered per person and local year."""
    return channels.channel_discovery(watched_from_tables(spark, root))


def country_mix_run(spark: SparkSession, root: str) -> DataFrame:
    """Watched videos per person and channel country, with shares."""
    return overview.country_mix(watched_from_tables(spark, root))


def viewing_sessions_run(spark: SparkSession, root: str) -> DataFrame:
    """Sittings of watched videos with pauses of at most 30 minutes."""
    return sittings.viewing_sessions(staged_watched(spark, root, "time", "time_eat", "channel_id"))


def related_channels_run(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels that most people watch together with each channel."""
    return sittings.related_channels(staged_watched(spark, root, "time", "time_eat", "channel_id"))


def search_outcomes_run(spark: SparkSession, root: str) -> DataFrame:
    """Every search with the video watched next, if any within 30 minutes."""
    return sittings.search_outcomes(history_from_tables(spark, root))


def watch_time_by_month_run(spark: SparkSession, root: str) -> DataFrame:
    """Length of the videos watched in 2024, month by month."""
    return overview.watch_time(watched_from_tables(spark, root), year=2024)


def channel_drilldown_run(spark: SparkSession, root: str) -> DataFrame:
    """The profile of the most-watched channel of all, for everyone who watched it."""
    watched = staged_watched(spark, root, *PROFILE_COLUMNS)
    top = (watched.filter(F.col("channel_id").isNotNull()).groupBy("channel_id").count()
           .orderBy(F.col("count").desc(), "channel_id").first())
    return channels.channel_profile(watched, categories_from_tables(spark, root),
                                    channel=top["channel_id"] if top else "")


def misspelled_channel_search_run(spark: SparkSession, root: str) -> DataFrame:
    """Channels found by the most-watched longer name with its second character left out."""
    watched = staged_watched(spark, root, "channel_id", "channel_name")
    top = (watched.where("channel_id is not null and length(channel_name) >= 8").groupBy("channel_name").count()
           .orderBy(F.col("count").desc(), "channel_name").first())
    name = top["channel_name"] if top else ""
    return channels.misspelled_channel_search(watched, name[:1] + name[2:])


def metadata_as_watched_run(spark: SparkSession, root: str) -> DataFrame:
    """The metadata of every history row as the catalogue knew it at the row's time."""
    return metadata_as_watched(history_from_tables(spark, root, keep_source=True),
                               read_table(spark, root, "video_items"), read_table(spark, root, "channel_items"))


def distincts_for_months_run(spark: SparkSession, root: str) -> DataFrame:
    """Distinct channels, videos and days of three years, from stored monthly summaries."""
    path = scratch_path(spark, "month-summaries")
    write_month_summaries(watched_from_tables(spark, root), path)
    return distincts_for_months(spark, path, "2021-07", "2024-06")


def lookup_ledger_run(spark: SparkSession, root: str) -> DataFrame:
    """The lookup ledger after one run for every landing time, in order."""
    path = scratch_path(spark, "ledger")
    landed = read_table(spark, root, "export_files").select(F.col("export_file").alias("src_file"), "landed_at")
    known = stage(spark, tagged_from_tables(spark, root).where("video_id is not null")
                  .join(landed, "src_file").groupBy(F.col("video_id").alias("id"))
                  .agg(F.min("landed_at").alias("known_at")), "known-videos")
    videos, channels = (stage(spark, table, "dimension") for table in dimensions_from_tables(spark, root))
    times = [row[0] for row in landed.select("landed_at").distinct().orderBy("landed_at").collect()]
    return lookup_runs(spark, path, 0, times, known, videos, channels)


def forget_person_run(spark: SparkSession, root: str) -> DataFrame:
    """What the stores hold of everybody else after the person with the most entries is removed."""
    base = scratch_path(spark, "forget")
    _first_load(spark, root, f"{base}/store")
    t = _inputs(spark, root)
    archive = loads.enrich_exports(spark, t["activity_export"], t["video_items"], t["channel_items"],
                                   f"{base}/archive", f"{base}/coverage")
    most = archive.groupBy("person").count().orderBy(F.col("count").desc(), "person").first()
    if most:
        forget_people(spark, [most["person"]], f"{base}/store", f"{base}/archive")
    return stored_people(spark, f"{base}/store", f"{base}/archive")


def retry_quarantine_run(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of the rows that a first load refused when the category feed has arrived."""
    store = scratch_path(spark, "retry")
    _first_load(spark, root, store)
    t = _inputs(spark, root)
    return retry_quarantine(spark, store, t["activity_export"], t["export_files"], t["video_items"],
                            t["channel_items"], upsert_categories_run(spark, root))


def merge_respelled_entries_run(spark: SparkSession, root: str) -> DataFrame:
    """The entries of a loaded history once rows that differ only in the spelling of their time are merged."""
    store = scratch_path(spark, "respelled")
    _first_load(spark, root, store)
    return merge_respelled_entries(spark, store, read_table(spark, root, "export_files"))


def rezone_history_run(spark: SparkSession, root: str) -> DataFrame:
    """The history with New York wall-clock times, written by local year and read back."""
    rezoned = rezone_history(spark, history_from_tables(spark, root), "America/New_York",
                             scratch_path(spark, "rezoned"))
    return rezoned.select("person", "activity_hash", "time", "time_local")


# Landed JSON files.


def read_export_files_run(spark: SparkSession, root: str) -> DataFrame:
    """The entries of every sound export file; broken files go to a quarantine table."""
    files = read_table(spark, root, "raw_files")
    landed_files.broken_files(files).write.mode("error").parquet(scratch_path(spark, "quarantine"))
    return landed_files.export_entries(files)


def check_landed_files_run(spark: SparkSession, root: str) -> DataFrame:
    """For each landed export file, whether it can be loaded and what it spans."""
    return landed_files.check_landed_files(read_table(spark, root, "raw_files"))


def load_enriched_files_run(spark: SparkSession, root: str) -> DataFrame:
    """The history after loading the already enriched files into a fresh store."""
    store = scratch_path(spark, "store")
    loads.load_enriched_files(spark, read_table(spark, root, "enriched_files"),
                              read_table(spark, root, "category_list"), store)
    return read_history(spark, store).select("person", *HISTORY_COLUMNS[1:])


def onboard_people_run(spark: SparkSession, root: str) -> DataFrame:
    """What arrived of each person when all landed export files are checked and loaded into a fresh store."""
    base = scratch_path(spark, "onboard")
    return onboard_people(spark, *[read_table(spark, root, name) for name in (
        "raw_files", "video_items", "channel_items", "category_list")], f"{base}/store", f"{base}/archive")
