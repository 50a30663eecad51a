"""Plan shape: no Python evaluation, no Cartesian products, partitioned windows, pushdown."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests import builders as b
from watchlens import runs
from watchlens.operators import enrich
from watchlens.plans.history import history_from_tables

REPORTS = ["headline_stats", "content_mix", "videos_per_day", "watch_time", "region_share",
           "time_patterns", "hour_heatmap", "channel_summary", "channel_hourly", "channel_rank",
           "channel_profile", "channel_search", "channel_renames", "top_channels",
           "top_categories", "category_channels", "most_replayed", "music_videos",
           "channel_leaderboard", "music_channels", "monthly_top_channel", "channel_race",
           "channel_audience", "global_top_videos", "approx_distinct_counts",
           "duration_quantiles", "heavy_hitter_channels", "late_row_audit",
           "export_overlap_audit", "lookup_worklist", "channel_discovery", "country_mix"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, root, name):
    plan = plan_text(getattr(runs, f"{name}_run")(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("name", [n for n in REPORTS
                                  if n not in ("channel_audience", "global_top_videos")])
def test_windows_are_partitioned(spark, root, name):
    plan = plan_text(getattr(runs, f"{name}_run")(spark, root))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], []" not in line, line


def test_history_shuffles_entries_once(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = history_from_tables(spark, f"{data_dir}/sf0.001")
        plan = history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(entry_key" in plan
    assert "hashpartitioning(person" not in plan


def test_many_entries_are_dealt_into_parts_that_a_task_can_sort(spark, scratch, monkeypatch):
    # Made-up rows: each entry comes twice, and every third has no video.
    entries = [(f"2024-01-01T10:00:{i:02}Z", f"Watched {i}",
                f"https://www.youtube.com/watch?v=aaaaaaaaa{i:02}" if i % 3 else None) for i in range(60)]
    tables = {
        "activity_export": b.activity(spark, [b.entry("ann", file, i, *entry) for file in ("f1", "f2")
                                              for i, entry in enumerate(entries)]),
        "export_files": b.export_files(spark, [("f1", "ann", dt.datetime(2024, 2, 1)),
                                               ("f2", "ann", dt.datetime(2024, 3, 1))]),
        "video_items": b.video_items(spark, [(f"aaaaaaaaa{i:02}", "10", "c1", "PT1M") for i in range(50)]),
        "channel_items": b.channel_items(spark, [("c1", "KE")]),
        "category_list": b.categories(spark, [("10", "Music")])}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(enrich, "ENTRIES_PER_TASK", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = history_from_tables(spark, scratch, keep_source=True)
        assert re.findall(r"hashpartitioning\(entry_key[^,]*, (\d+)\)", plan_text(history)) == ["12"]
        rows = history.orderBy("src_pos").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r["src_file"], r["src_pos"], r["category_id"]) for r in rows] == [
        ("f1", i, "10" if i % 3 and i < 50 else None) for i in range(60)]


def test_copies_without_the_control_or_with_moved_text_are_one_entry(spark, scratch):
    # Made-up rows: the last two give the same key text, as the bar may belong to the URL or to the title.
    url, time = "https://www.youtube.com/watch?v=aaaaaaaaaaa", "2024-01-01T10:00:00Z"
    tables = {
        "activity_export": b.activity(spark, [
            b.entry("ann", "f1", 0, time, "Watched one", url, controls=[]),
            b.entry("ann", "f2", 0, time, "Watched one", url),
            b.entry("ann", "f1", 1, time, "&v=bbbbbbbbbbb|x", "https://www.youtube.com/watch?"),
            b.entry("ann", "f2", 1, time, "x", "https://www.youtube.com/watch?|&v=bbbbbbbbbbb")]),
        "export_files": b.export_files(spark, [("f1", "ann", dt.datetime(2024, 2, 1)),
                                               ("f2", "ann", dt.datetime(2024, 3, 1))]),
        "video_items": b.video_items(spark, [("aaaaaaaaaaa", "10", "c1", "PT1M"), ("bbbbbbbbbbb", "10", "c1", "PT1M")]),
        "channel_items": b.channel_items(spark, [("c1", "KE")]),
        "category_list": b.categories(spark, [("10", "Music")])}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    rows = history_from_tables(spark, scratch, keep_source=True).orderBy("src_pos").collect()
    assert [(r["src_file"], r["src_pos"], r["video_id"], r["category_id"]) for r in rows] == [
        ("f1", 0, None, None), ("f1", 1, None, None)]


@pytest.mark.parametrize("run", ["videos_per_day", "viewing_sessions", "channel_leaderboard", "channel_race",
                                 "channel_profile"])
def test_staged_reports_keep_only_the_columns_they_read(spark, data_dir, monkeypatch, run):
    kept = []
    monkeypatch.setattr(runs, "stage", lambda spark, df, label: kept.extend(df.columns) or df)
    getattr(runs, f"{run}_run")(spark, f"{data_dir}/sf0.001")
    assert kept and not {"activity_hash", "header", "channel_url"} & set(kept)
