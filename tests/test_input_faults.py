"""Inputs that look valid at first sight, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from watchlens.functions import iso_duration_seconds
from watchlens.functions.slugs import is_valid_slug, normalized_slug
from watchlens.plans.channels import _ilike_pattern


def test_trailing_line_breaks_are_not_ignored(spark):
    row = spark.range(1).select(
        iso_duration_seconds(F.lit("PT5S\n")).alias("broken"), iso_duration_seconds(F.lit("PT5S")).alias("whole"),
        is_valid_slug(F.lit("anna\n")).alias("slug"),
        normalized_slug(F.lit(" Anna ")).alias("trimmed")).first()
    assert (row.broken, row.whole, row.slug, row.trimmed) == (None, 5, False, "anna")


@pytest.mark.parametrize(("typed", "pattern"), [
    (r"a\\b", r"%a\\b%"), (r"end\\", r"%end\\%"), (r"a\b", "%ab%"), ("end\\", "%end%"),
    (r"100\%", r"%100\%%"), (r"\\\x", r"%\\x%"), ("a_b", "%a_b%")])
def test_search_reads_backslashes_in_pairs(typed, pattern):
    assert _ilike_pattern(typed) == pattern
