"""Queries without one fixed answer, checked against brute force within their promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from watchlens import runs
from watchlens.plans.history import history_from_tables, tagged_from_tables, watched_from_tables
from watchlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_lookup_worklist_batches(spark, root):
    work = runs.lookup_worklist_run(spark, root).collect()
    videos = {r["video_id"] for r in tagged_from_tables(spark, root).collect()
              if r["video_id"] is not None}
    known = {r["id"]: r["snippet"]["channelId"] if r["snippet"] else None
             for r in read_table(spark, root, "video_items").collect()}
    channels = {known[v] for v in videos if v in known and known[v] is not None}
    by_kind = {"video": [], "channel": []}
    for r in work:
        by_kind[r["kind"]].append((r["id"], r["batch"]))
    for kind, expected in (("video", videos), ("channel", channels)):
        ids = [i for i, _ in by_kind[kind]]
        assert len(ids) == len(set(ids)) and set(ids) == expected
        sizes = {}
        for _, batch in by_kind[kind]:
            assert batch >= 0
            sizes[batch] = sizes.get(batch, 0) + 1
        assert max(sizes.values()) <= 50
        assert len(sizes) == math.ceil(len(ids) / 50)


def test_approx_distinct_counts_within_five_percent(spark, root):
    h = history_from_tables(spark, root)
    v = h.filter((F.col("activity_type") == "watched") & (F.col("content_type") == "video"))
    exact = {r["person"]: r for r in h.select("person").distinct().join(
        v.groupBy("person").agg(F.count_distinct("channel_id").alias("channels"),
                                F.count_distinct("video_id").alias("videos"),
                                F.count_distinct(F.to_date("time_eat")).alias("active_days")),
        "person", "left").collect()}
    approx = {r["person"]: r for r in runs.approx_distinct_counts_run(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for person, e in exact.items():
        for col in ("channels", "videos", "active_days"):
            want = e[col] or 0
            got = approx[person][col]
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want


def test_approx_channel_audience(spark, root):
    v = watched_from_tables(spark, root).filter(F.col("channel_id").isNotNull())
    exact = {r["channel_id"]: (r["people"], r["plays"]) for r in v.groupBy("channel_id").agg(
        F.count_distinct("person").alias("people"), F.count(F.lit(1)).alias("plays")).collect()}
    got = {r["channel_id"]: (r["people"], r["plays"])
           for r in runs.approx_channel_audience_run(spark, root).collect()}
    assert got.keys() == exact.keys()
    for cid, (people, plays) in exact.items():
        assert got[cid][1] == plays and got[cid][0] >= 1
        assert abs(got[cid][0] - people) <= 0.05 * people


def test_duration_quantiles_rank_error(spark, root):
    plays = {}
    for r in watched_from_tables(spark, root).filter(
            F.col("video_duration_seconds").isNotNull()).collect():
        plays.setdefault(r["person"], []).append(r["video_duration_seconds"])
    got = {r["person"]: r for r in runs.duration_quantiles_run(spark, root).collect()}
    assert got.keys() == plays.keys()
    for person, values in plays.items():
        values.sort()
        n = len(values)
        assert got[person]["n"] == n
        tolerance = max(1, math.floor(0.01 * n))
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == got[person][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance


def test_heavy_hitters_are_exact(spark, root):
    v = watched_from_tables(spark, root)
    total = v.count()
    counts = {r["channel_id"]: r["n"] for r in v.filter(F.col("channel_id").isNotNull())
              .groupBy("channel_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["channel_id"]: r["plays_estimate"]
           for r in runs.heavy_hitter_channels_run(spark, root).collect()}
    assert got == {c: n for c, n in counts.items() if n >= 0.01 * total}
