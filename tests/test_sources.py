"""Sources: raw JSON-array exports, category upserts and catalogue dimensions."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests import builders as b
from watchlens.sources.catalogue import (channel_dimension, metadata_refetch_changes,
                                         video_dimension)
from watchlens.sources.categories import upsert_categories
from watchlens.sources.exports import combine_people, read_activity, read_export_json
from watchlens.schemas import VIDEO_ITEMS


def test_read_export_json_round_trip(spark, scratch):
    # Made-up export entries for the test.
    entries = [
        {"header": "YouTube", "title": "Watched a", "titleUrl": "https://x/watch?v=AAAAAAAAAA1",
         "time": "2024-01-02T09:00:00Z", "subtitles": [{"name": "Alpha", "url": "u"}],
         "activityControls": ["YouTube watch history"], "products": ["YouTube"]},
        {"header": "YouTube", "title": "Searched for b", "time": "2024-01-01T09:00:00Z"},
        {"title": "Watched c", "details": [{"name": "From Google Ads"}]},
    ]
    folder = os.path.join(scratch, "landing", "person=Ab-1")
    os.makedirs(folder)
    with open(os.path.join(folder, "watch-history-1.json"), "w", encoding="utf-8") as f:
        json.dump(entries, f)
    raw = read_export_json(spark, os.path.join(scratch, "landing"))
    rows = sorted(raw.collect(), key=lambda r: r["entry_pos"])
    assert [r["entry_pos"] for r in rows] == [0, 1, 2]
    assert {r["export_file"] for r in rows} == {"person=Ab-1/watch-history-1.json"}
    assert rows[0]["person"] == "Ab-1" and rows[0]["subtitles"][0]["name"] == "Alpha"
    flat = {r["src_pos"]: r for r in read_activity(raw).collect()}
    assert flat[0]["person"] == "ab-1" and flat[0]["watch_control"] is True
    assert flat[1]["channel_name"] is None and flat[1]["watch_control"] is False
    assert flat[2]["is_ad"] is True and flat[2]["time_text"] is None


def test_slug_rules_and_people(spark):
    rows = [b.entry(p, f"person={p}/f.json", i, "2024-01-01T00:00:00Z", "Watched x")
            for i, p in enumerate([" Ab ", "ab", "AB", "0007", "bad_one", "bad_one"])]
    df = b.activity(spark, rows)
    valid = {r["person"] for r in read_activity(df).collect()}
    assert valid == {"ab", "0007"}
    people = {r["person"]: (r["valid"], r["spellings"], r["entries"])
              for r in combine_people(df).collect()}
    assert people == {"ab": (True, 3, 3), "0007": (True, 1, 1), "bad_one": (False, 1, 2)}


def test_upsert_categories(spark):
    current = b.categories(spark, [("10", "Music"), ("21", "Videoblogging"), ("30", "Movies")])
    sent = dt.datetime(2025, 1, 1)
    updates = spark.createDataFrame(
        [(1, "21", "Vlogs", sent), (2, "45", "Podcasts", sent), (3, "46", " ", sent),
         (4, "47", None, sent), (5, "45", "Podcasts & Radio", sent), (6, "30", "", sent),
         (7, "50", "Learning ", sent)],
        "seq bigint, category_id string, category_name string, sent_at timestamp")
    once = upsert_categories(current, updates)
    got = {r["category_id"]: r["category_name"] for r in once.collect()}
    assert got == {"10": "Music", "21": "Vlogs", "30": "Movies", "45": "Podcasts & Radio",
                   "50": "Learning "}
    twice = {r["category_id"]: r["category_name"]
             for r in upsert_categories(once, updates).collect()}
    assert twice == got


def test_catalogue_latest_answer_and_best_image(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)

    def thumbs(maxres, high):
        return ((maxres,) if maxres is not None else None,
                (high,) if high is not None else None, None, ("d",))

    rows = [("v1", ("10", "UC1", thumbs("m", "h")), ("PT1M",), early),
            ("v1", (None, "UC1", thumbs("", "h")), ("PT2M",), late),
            ("v1", (None, "UC1", thumbs("", "h")), ("PT2M",), late),
            ("v2", ("20", "UC2", thumbs(None, None)), None, early)]
    items = spark.createDataFrame(rows, VIDEO_ITEMS)
    dims = {r["video_id"]: tuple(r)[1:] for r in video_dimension(items).collect()}
    assert dims == {"v1": (None, "UC1", "PT2M", "h"), "v2": ("20", "UC2", None, "d")}
    changes = {r["video_id"]: tuple(r)[1:] for r in metadata_refetch_changes(items).collect()}
    assert changes == {"v1": (2, True, False, True)}
    channels = b.channel_items(spark, [("UC1", "ke"), ("UC2", "")])
    got = {r["channel_id"]: r["country"] for r in channel_dimension(channels).collect()}
    assert got == {"UC1": "ke", "UC2": ""}
    assert video_dimension(items).filter(F.col("video_id") == "v1").count() == 1


def test_channel_search_keeps_wildcards(spark):
    from watchlens.plans.channels import channel_search
    rows = [("p", "UC1", name, None, None) for name in ("Alpha HD", "alpha_x", "A%B", "Beta")]
    v = spark.createDataFrame(rows, "person string, channel_id string, channel_name string, "
                                    "channel_image_url string, channel_country string")

    def names(q):
        return sorted(r["channel_name"] for r in channel_search(v.withColumn(
            "channel_id", F.col("channel_name")), q=q).collect())

    assert names("a_x") == ["alpha_x"]
    assert names("a%b") == ["A%B"]
    assert names("l%h") == ["Alpha HD", "alpha_x"]
    assert names("a\\_x") == ["alpha_x"]
    assert names("\\a") == ["A%B", "Alpha HD", "Beta", "alpha_x"]
    assert names("  ") == ["A%B", "Alpha HD", "Beta", "alpha_x"]
