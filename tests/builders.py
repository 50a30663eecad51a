"""Builders of small input tables for tests, in the layouts of the real tables."""

from __future__ import annotations

import datetime as dt

from watchlens.schemas import (ACTIVITY_EXPORT, CATEGORY_LIST, CHANNEL_ITEMS, EXPORT_FILES,
                               SYNC_STATE, VIDEO_ITEMS)

WATCH = ["YouTube watch history"]


def entry(person, export_file, pos, time, title, url=None, channel=None, *, ad=False,
          controls=WATCH, subtitles=None):
    """One export row; ``channel`` gives a one-element subtitles array."""
    if subtitles is None and channel is not None:
        subtitles = [(channel, f"https://www.youtube.com/channel/{channel}")]
    details = [("From Google Ads",)] if ad else None
    return (person, export_file, pos, "YouTube", title, url, time, subtitles, details, controls,
            ["YouTube"])


def activity(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_EXPORT)


def export_files(spark, files):
    """``files``: (export_file, person, landed_at) with naive UTC datetimes."""
    return spark.createDataFrame(
        [(f, p, landed, landed) for f, p, landed in files], EXPORT_FILES)


def video_items(spark, videos, fetched=dt.datetime(2025, 1, 1)):
    """``videos``: (id, category, channel, duration)."""
    rows = [(vid, (cat, ch, ((f"https://i/{vid}/maxres",), None, None, None)), (dur,), fetched)
            for vid, cat, ch, dur in videos]
    return spark.createDataFrame(rows, VIDEO_ITEMS)


def channel_items(spark, channels, fetched=dt.datetime(2025, 1, 1)):
    """``channels``: (id, country)."""
    rows = [(cid, (country, ((f"https://i/{cid}/high",), None, None)), fetched)
            for cid, country in channels]
    return spark.createDataFrame(rows, CHANNEL_ITEMS)


def categories(spark, pairs):
    return spark.createDataFrame(pairs, CATEGORY_LIST)


def sync_state(spark, marks):
    """``marks``: (person, ISO text or None)."""
    return spark.createDataFrame(
        [(p, "last_synced_time", v, dt.datetime(2025, 1, 1)) for p, v in marks], SYNC_STATE)
