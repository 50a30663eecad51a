"""Reading landed JSON files, against Python's own JSON parser and on files made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from watchlens import runs
from watchlens.jobs.loads import load_enriched_files
from watchlens.schemas import ACTIVITY_ENTRY

LANDED = dt.datetime(2024, 1, 1)
SEARCH = '{"title": "Searched for tea", "time": "2024-01-02T10:00:00Z"}'


def parsed(content):
    """The entries of a complete JSON array of objects, else None."""
    try:
        entries = json.loads(content)
    except (TypeError, ValueError):
        return None
    sound = isinstance(entries, list) and all(isinstance(e, dict) for e in entries)
    return entries if sound else None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_entries_equal_those_of_a_plain_parser(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    names = [f.name for f in ACTIVITY_ENTRY.fields]
    expected = {(f["file_path"], pos): [entry.get(name) for name in names]
                for f in spark.read.parquet(f"{root}/raw_files.parquet").collect()
                for pos, entry in enumerate(parsed(f["content"]) or [])}
    found = {}
    for row in runs.read_export_files_run(spark, root).collect():
        r = row.asDict(recursive=True)
        assert r["person"] == r["export_file"].split("=")[1].split("/")[0]
        found[r["export_file"], r["entry_pos"]] = [r[name] for name in names]
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for name, value, got in zip(names, values, found[key]):
            if name == "subtitles" and value:
                value = [{"name": s.get("name"), "url": s.get("url")} for s in value]
            assert got == value, (key, name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_onboarding_counts_agree_with_the_file_check(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    verdicts = runs.check_landed_files_run(spark, root).collect()
    found = runs.onboard_people_run(spark, root).collect()
    valid = [r for r in verdicts if r.verdict != "invalid person"]
    assert sum(r.files for r in found) == len(valid)
    assert sum(r.files_refused for r in found) == sum(r.verdict != "ok" for r in valid)
    assert sum(r.rows_read for r in found) == sum(r.entries for r in valid if r.verdict == "ok")
    assert all(r.videos <= r.rows_inserted <= r.rows_read - r.rows_rejected for r in found)
