"""Declared schemas of the input tables and the stored tables, and fixed vocabularies.

Schemas are always declared, never inferred, so a malformed input fails the read instead of
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

URL = T.StructType([T.StructField("url", T.StringType())])

ACTIVITY_ENTRY = T.StructType([
    T.StructField("header", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("titleUrl", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("subtitles", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]))),
    T.StructField("details", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("activityControls", T.ArrayType(T.StringType())),
    T.StructField("products", T.ArrayType(T.StringType())),
])

# Export entries that an earlier enrichment completed with these catalogue answers.
ENRICHED_ENTRY = T.StructType(list(ACTIVITY_ENTRY.fields) + [
    T.StructField(name, T.StringType()) for name in (
        "videoId", "categoryId", "videoThumbnailUrl", "channelId", "channelImageUrl",
        "channelCountry", "videoDuration")])

# Landed JSON files, one row each.
LANDED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

ACTIVITY_EXPORT = T.StructType(
    [T.StructField("person", T.StringType()),
     T.StructField("export_file", T.StringType()),
     T.StructField("entry_pos", T.IntegerType())]
    + list(ACTIVITY_ENTRY.fields))

EXPORT_FILES = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("person", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

VIDEO_ITEMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("categoryId", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("thumbnails", T.StructType([
            T.StructField("maxres", URL), T.StructField("high", URL),
            T.StructField("medium", URL), T.StructField("default", URL)])),
    ])),
    T.StructField("contentDetails", T.StructType([T.StructField("duration", T.StringType())])),
    T.StructField("fetched_at", T.TimestampType()),
])

CHANNEL_ITEMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("thumbnails", T.StructType([
            T.StructField("high", URL), T.StructField("medium", URL),
            T.StructField("default", URL)])),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
])

SYNC_STATE = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("state_key", T.StringType()),
    T.StructField("state_value", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CATEGORY_LIST = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("category_name", T.StringType()),
])

CATEGORY_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

INPUT_TABLES = {
    "activity_export": ACTIVITY_EXPORT,
    "export_files": EXPORT_FILES,
    "video_items": VIDEO_ITEMS,
    "channel_items": CHANNEL_ITEMS,
    "sync_state": SYNC_STATE,
    "category_list": CATEGORY_LIST,
    "category_updates": CATEGORY_UPDATES,
    "raw_files": LANDED_FILES,
    "enriched_files": LANDED_FILES,
}

# The stored history table: one row per (person, activity_hash).
HISTORY = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("activity_hash", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("title_url", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("channel_url", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("time_eat", T.TimestampNTZType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("video_thumbnail_url", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_image_url", T.StringType()),
    T.StructField("channel_country", T.StringType()),
    T.StructField("is_short", T.BooleanType()),
    T.StructField("video_duration_seconds", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

BOOKMARKS = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("last_synced_time", T.TimestampType()),
])

# The control that marks an entry as part of the watch history.
WATCH_HISTORY_CONTROL = "YouTube watch history"

# The details entry name that marks an advertisement.
AD_MARKER = "From Google Ads"

# The 54 African ISO 3166-1 alpha-2 country codes, the default region set.
AFRICA = (
    "DZ", "AO", "BJ", "BW", "BF", "BI", "CV", "CM", "CF", "TD", "KM", "CG", "CD", "DJ", "EG",
    "GQ", "ER", "SZ", "ET", "GA", "GM", "GH", "GN", "GW", "CI", "KE", "LS", "LR", "LY", "MG",
    "MW", "ML", "MR", "MU", "MA", "MZ", "NA", "NE", "NG", "RW", "ST", "SN", "SC", "SL", "SO",
    "ZA", "SS", "SD", "TZ", "TG", "TN", "UG", "ZM", "ZW",
)

# The category id of music videos.
MUSIC_CATEGORY = "10"

# The name given to a category id that the category dimension does not list.
UNCATEGORIZED = "Uncategorized"

# Local wall clock of the reports: East Africa Time, UTC+3 all year.
LOCAL_OFFSET_MINUTES = 180
