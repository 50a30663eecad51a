"""A hand-worked fixture: sixteen export rows covering the edge cases of every stage.

All names, ids and times are made up for the test. Expected values were worked out by hand
from the table semantics.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests import builders as b
from watchlens.jobs import loads
from watchlens.operators.enrich import enrich_activity, tag_video_ids
from watchlens.operators.normalize import build_history, normalize
from watchlens.operators.validate import passing_rows, with_reasons
from watchlens.plans import channels
from watchlens.sources.catalogue import channel_dimension, video_dimension
from watchlens.sources.exports import read_activity

A, B, C, D = "AAAAAAAAAA1", "BBBBBBBBBB2", "CCCCCCCCCC3", "DDDDDDDDDD4"
YT = "https://www.youtube.com"
F1 = "person=p1/watch-history-1.json"
NO = object()


def _rows(with_row_16=False):
    e = b.entry
    rows = [
        e("p1", F1, 0, "2023-12-31T20:59:59.999Z", "Watched Song one", f"{YT}/watch?v={A}", "Alpha"),
        e("p1", F1, 1, "2023-12-31T20:59:59.999Z", "Watched Song one", f"{YT}/watch?v={A}", "Alpha"),
        e("p1", F1, 2, "2023-12-31T21:00:00Z", "Watched Song one", f"{YT}/watch?v={A}", "Alpha"),
        e("p1", F1, 3, "2024-01-02T06:00:00Z", "Watched Song one", f"{YT}/watch?v={A}", "Alpha HD"),
        e("p1", F1, 4, "2021-06-06T09:00:00Z", "Watched Sketch", f"{YT}/watch?v={B}", "Beta"),
        e("p1", F1, 5, "2024-01-02T07:00:00Z", "Watched Live", f"{YT}/watch?v={C}", "Beta"),
        e("p1", F1, 6, "2024-02-01T08:00:00Z", "Watched Gone", f"{YT}/watch?v={D}", subtitles=[]),
        e("p1", F1, 7, "2024-01-02T08:00:00Z", "Watched Promo #Shorts", f"{YT}/watch?v={D}", ad=True),
        e("p1", F1, 8, "2024-01-02T09:00:00Z", "Watched Clip", f"{YT}/shorts/{D}"),
        e("p1", F1, 9, "2024-01-02T09:30:00Z", "Watched Clip #SHORTS", f"{YT}/watch?v={D}"),
        e("p1", F1, 10, "2024-01-02T10:00:00Z", "Viewed a post", f"{YT}/post/x"),
        e("p1", F1, 11, "2024-03-01T10:00:00Z", "Searched for spark",
          f"{YT}/results?search_query=spark", controls=None),
        e("p1", F1, 12, "2024-01-02T10:30:00Z", "Liked Song one", f"{YT}/watch?v={A}", "Alpha",
          controls=None),
        e("p1", F1, 13, "2024-01-02T11:00:00Z", "Watched a removed video"),
        e("p1", F1, 14, "2024-01-02T12:00:00Z", None),
    ]
    if with_row_16:
        rows.append(e("p1", F1, 15, None, "Watched Song one", f"{YT}/watch?v={A}", "Alpha"))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "activity": b.activity(spark, _rows()),
        "files": b.export_files(spark, [(F1, "p1", dt.datetime(2024, 3, 2))]),
        "videos": b.video_items(spark, [(A, "10", "UC1", "PT3M20S"), (B, "23", "UC2", "PT1H2M3S"),
                                        (C, "34", "UC2", "P0D")]),
        "channels": b.channel_items(spark, [("UC1", "KE"), ("UC2", None)]),
        "categories": b.categories(spark, [("10", "Music"), ("23", "Comedy"), ("34", "Comedy")]),
        "sync": b.sync_state(spark, []),
    }


@pytest.fixture(scope="module")
def history(tables):
    enriched = enrich_activity(tag_video_ids(read_activity(tables["activity"])),
                               video_dimension(tables["videos"]),
                               channel_dimension(tables["channels"]))
    checked = with_reasons(normalize(enriched), tables["categories"])
    return build_history(passing_rows(checked), tables["files"]).persist()


def test_row_classes_and_keys(history):
    rows = {r["title"] if r["title"] else "<none>": r for r in history.collect()}
    assert history.count() == 14
    assert rows["Watched Promo #Shorts"]["content_type"] == "ad"
    assert rows["Watched Promo #Shorts"]["is_short"] is True
    assert rows["Watched Clip"]["content_type"] == "short"
    assert rows["Watched Clip #SHORTS"]["is_short"] is True
    assert rows["Viewed a post"]["activity_type"] == "viewed"
    assert rows["Searched for spark"]["activity_type"] == "searched for"
    assert rows["Liked Song one"]["video_id"] is None
    assert rows["Watched a removed video"]["activity_hash"] == (
        "06f7ee15200e4ce2fa6c3f5fda1afe9e2cd75a4c63aa072ca77b19d43d9b883e")
    assert rows["<none>"]["activity_type"] == "unknown"
    assert rows["<none>"]["activity_hash"] == (
        "67302473d29d0858d993a704c437c61bd5d788620fb40e6547514d1c5bf223f3")
    assert rows["Watched Gone"]["channel_name"] is None
