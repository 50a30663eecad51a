"""Load invariants: idempotent replays, incremental equals full, insert-if-absent appends."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from watchlens.functions import parse_instant
from watchlens.jobs import loads
from watchlens.operators.normalize import normalize
from watchlens.plans.history import enriched_from_tables
from watchlens.session import staging
from watchlens.sources.exports import read_activity, slug_rejects
from watchlens.sources.tables import read_table
from watchlens.store import tables as stored_tables

NAMES = ("activity_export", "export_files", "video_items", "channel_items", "category_list",
         "sync_state")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def tables(spark, root):
    return {name: read_table(spark, root, name) for name in NAMES}


def rows_of(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def first_load(spark, root, store):
    t = tables(spark, root)
    return loads.first_load(spark, t["activity_export"], t["export_files"], t["video_items"],
                            t["channel_items"], t["category_list"], t["sync_state"], store,
                            on_invalid="drop")


def test_full_load_from_archive_matches_first_load(spark, root, scratch):
    t = tables(spark, root)
    archive = loads.enrich_exports(spark, t["activity_export"], t["video_items"],
                                   t["channel_items"], f"{scratch}/archive", f"{scratch}/cov")
    report = loads.full_load(spark, archive, t["export_files"], t["category_list"],
                             t["sync_state"], f"{scratch}/full", on_invalid="drop")
    direct = first_load(spark, root, f"{scratch}/first")
    assert rows_of(report, report.columns) == rows_of(direct, report.columns)
    with pytest.raises(loads.InvalidRowsError):
        loads.full_load(spark, archive, t["export_files"], t["category_list"],
                        t["sync_state"], f"{scratch}/strict")
    assert not os.path.exists(f"{scratch}/strict/history")


def test_normalize_keeps_row_count(spark, root):
    enriched = enriched_from_tables(spark, root)
    assert normalize(enriched).count() == enriched.count() == read_activity_count(spark, root)


def read_activity_count(spark, root):
    from watchlens.sources.exports import read_activity
    return read_activity(read_table(spark, root, "activity_export")).count()


def _incremental(spark, t, export, scratch, **options):
    return loads.incremental_load(
        spark, export, t["export_files"], t["video_items"], t["channel_items"], t["category_list"],
        t["sync_state"].limit(0), f"{scratch}/store", f"{scratch}/archive", **options)


def test_empty_delta_writes_nothing(spark, root, scratch):
    t = tables(spark, root)
    later = read_activity(t["activity_export"]).select("person").distinct().select(
        "person", F.lit("last_synced_time").alias("state_key"),
        F.lit("2100-01-01T00:00:00+00:00").alias("state_value"),
        F.current_timestamp().alias("updated_at"))
    timed = t["activity_export"].where(parse_instant(F.col("time")).isNotNull())  # others are rejected
    timed = timed.join(slug_rejects(timed).select("export_file").distinct(), "export_file", "left_anti")
    report = loads.incremental_load(
        spark, timed, t["export_files"], t["video_items"], t["channel_items"], t["category_list"], later, f"{scratch}/store", f"{scratch}/archive")
    assert report.count() and report.agg(F.sum("delta_rows")).first()[0] == 0
    assert {r["new_bookmark"].year for r in report.collect()} <= {2100, 2099}
    assert not list(Path(scratch).rglob("*.parquet"))


def test_refusing_load_writes_nothing(spark, root, scratch):
    t = tables(spark, root)
    with pytest.raises(loads.InvalidRowsError):
        _incremental(spark, {**t, "category_list": t["category_list"].limit(0)},
                     t["activity_export"], scratch, on_invalid="fail")
    assert not list(Path(scratch).rglob("*.parquet"))


def test_invalid_slugs_reach_the_quarantine_without_new_rows(spark, root, scratch):
    t = tables(spark, root)
    refused = t["activity_export"].limit(3).withColumn("person", F.lit("made_up"))
    report = _incremental(spark, t, refused, scratch)
    assert report.count() == 0
    found = spark.read.parquet(f"{scratch}/store/quarantine").collect()
    assert [(r.person, r.reasons) for r in found] == [("made_up", ["person"])] * 3


def test_load_numbers_copies_in_the_batch_that_it_stores(spark, root, scratch, monkeypatch):
    kept = {}

    @contextmanager
    def noting(session, keep_after_failure=False):
        with staging(session, keep_after_failure) as keep:
            def note(df, label):
                kept[label] = df.columns
                return keep(df, label)
            yield note

    monkeypatch.setattr(loads, "staging", noting)
    for batches in ({"load-batch", "history-insert"}, {"load-batch", "history-insert", "new-keys"}):
        first_load(spark, root, f"{scratch}/store")
        assert set(kept) == batches
    assert "copy" in kept["load-batch"] and "time_text" not in kept["load-batch"]
    assert kept["new-keys"] == ["year", "person", "activity_hash"]


@pytest.mark.parametrize("fill_files", [0, 100_000])
def test_replaced_partitions_are_compressed_and_leave_the_others(spark, scratch, monkeypatch, fill_files):
    monkeypatch.setattr(stored_tables, "ROWS_THAT_FILL_FILES", fill_files)
    path = f"{scratch}/table"
    spark.createDataFrame([(1, 2020), (2, 2021), (3, 2022)], "id int, year int").write.partitionBy("year").parquet(path)
    stored_tables.replace_partitions(
        spark.createDataFrame([(4, 2020), (5, 2020)], "id int, year int"), path, "year", [2020, 2021])
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(4, 2020), (5, 2020), (3, 2022)}
    assert list(Path(path, "year=2020").glob("*.zstd.parquet"))
