"""Stored data that changes later: people who leave, newer metadata, and summaries of months."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests import builders
from watchlens.jobs import loads
from watchlens.jobs.month_summaries import distincts_for_months, write_month_summaries
from watchlens.plans.channels import misspelled_channel_search
from watchlens.plans.history import dimensions_from_tables, tagged_from_tables, watched_from_tables
from watchlens.runs import lookup_ledger_run
from watchlens.sources.tables import read_table

DAY = dt.datetime(2025, 1, 1)
VIDEO = "https://www.youtube.com/watch?v="


def inputs(spark):
    """Made-up exports of two people; one is spelled in two ways, and one entry has no valid time."""
    rows = [
        builders.entry(" Ann ", "a1", 0, "2024-01-05T10:00:00Z", "Watched A", VIDEO + "aaaaaaaaaaa", "One"),
        builders.entry("ann", "a2", 0, "2023-06-05T10:00:00Z", "Watched B", VIDEO + "bbbbbbbbbbb", "Two"),
        builders.entry("ANN", "a2", 1, "yesterday", "Watched C", VIDEO + "ccccccccccc", "Two"),
        builders.entry("bob", "b1", 0, "2024-01-05T10:00:00Z", "Watched A", VIDEO + "aaaaaaaaaaa", "One"),
        builders.entry("bob", "b1", 1, "soon", "Watched C", VIDEO + "ccccccccccc", "Two"),
        builders.entry("bob", "b1", 2, "2024-02-05T10:00:00Z", "Searched for x")]
    return {
        "activity_export": builders.activity(spark, rows),
        "export_files": builders.export_files(spark, [("a1", "ann", DAY), ("a2", "ann", DAY), ("b1", "bob", DAY)]),
        "video_items": builders.video_items(spark, [("aaaaaaaaaaa", "10", "UC1", "PT1M"),
                                                    ("bbbbbbbbbbb", "10", "UC2", "PT2M")]),
        "channel_items": builders.channel_items(spark, [("UC1", "KE")]),
        "categories": builders.categories(spark, [("10", "Music"), ("20", "Games")]),
        "sync_state": builders.sync_state(spark, [("ann", None), ("cy", "2020-01-01T00:00:00+00:00")])}


@pytest.mark.parametrize("months", [("2021-07", "2024-06"), ("2023-03", "2023-03"), ("1999-01", "1999-12")])
def test_month_summaries_are_close_to_exact_counts(spark, data_dir, scratch, months):
    v = watched_from_tables(spark, f"{data_dir}/sf0.01")
    write_month_summaries(v, f"{scratch}/months")
    found = {r.person: r for r in distincts_for_months(spark, f"{scratch}/months", *months).collect()}
    exact = v.where(F.date_format("time_eat", "yyyy-MM").between(*months)).groupBy("person").agg(
        F.count_distinct("channel_id").alias("channels"), F.count_distinct("video_id").alias("videos"),
        F.count_distinct(F.to_date("time_eat")).alias("active_days")).collect()
    assert found.keys() == {r.person for r in exact}
    for r in exact:
        near = found[r.person]
        assert near.channels == pytest.approx(r.channels, rel=0.05, abs=0)
        assert near.videos == pytest.approx(r.videos, rel=0.05, abs=0)
        assert near.active_days == r.active_days


def test_lookups_wait_longer_after_each_miss(spark, data_dir):
    """Every id's asks, worked out one run after the other in plain Python."""
    root = f"{data_dir}/sf0.001"
    landed = {r.export_file: r.landed_at for r in read_table(spark, root, "export_files").collect()}
    videos, channels = ({r[0]: r for r in table.collect()} for table in dimensions_from_tables(spark, root))
    known = {}
    for r in tagged_from_tables(spark, root).where("video_id is not null").select("src_file", "video_id").collect():
        known.setdefault(landed[r.src_file], set()).add(r.video_id)
    want, times = {}, sorted(set(landed.values()))

    def ask(kind, ids, answers, now):
        due = {i for (k, i), e in want.items() if k == kind and e[-1] and e[-1] <= now}
        for i in due | {i for i in ids if (kind, i) not in want}:
            _, asks, first, *_ = want.get((kind, i), (None, 0, now))
            wait = None if i in answers else now + dt.timedelta(days=2 ** asks)
            want[kind, i] = (i in answers, asks + 1, first, now, wait)

    for now in times:
        ask("video", known.get(now, ()), videos, now)
        ask("channel", {videos[i].channel_id for (k, i), e in want.items() if k == "video" and e[0]} - {None},
            channels, now)
    found = {(r.kind, r.id): tuple(r)[2:] for r in lookup_ledger_run(spark, root).collect()}
    assert found == want and max(e[1] for e in found.values()) > 2


def test_search_forgives_one_typing_error(spark):
    names = ["Deep Sea Radio", "DEEP SE RADIO", "Deep Sela Radio", "Deep Xea Radio", "Dep Se Radio", "100%", None]
    v = spark.createDataFrame([("ann", f"UC{i}", name) for i, name in enumerate(names)],
                              "person string, channel_id string, channel_name string")

    def found(q):
        return {r.channel_id: r.edits for r in misspelled_channel_search(v, q).collect()}

    assert found(" deep sea radio ") == {"UC0": 0, "UC1": 1, "UC2": 1, "UC3": 1}
    assert found("00%") == {"UC5": 0} and found("10.%") == {"UC5": 1}
    assert len(found("")) == 6 and set(found("").values()) == {0}
    assert found("z") == {f"UC{i}": 1 for i in range(6)}
