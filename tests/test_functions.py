"""Column expressions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from watchlens.functions import (activity_hash, activity_type, content_type, display_title,
                                 is_short, is_valid_slug, iso_duration_seconds, local_wall_clock,
                                 normalized_slug, parse_instant, video_id_from_url)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_activity_hash_matches_sha256_of_raw_text(spark):
    rows = [("2023-12-31T20:59:59.999Z", "https://www.youtube.com/watch?v=AAAAAAAAAA1",
             "Watched Song one"),
            ("2024-01-02T11:00:00Z", None, "Watched a removed video"),
            ("2024-01-02T12:00:00Z", None, None),
            (None, None, None),
            ("2024-01-02T09:00:00.5Z", "u", "Watched café \U0001F600")]
    df = spark.createDataFrame(rows, "t string, u string, ti string")
    got = [r[0] for r in df.select(activity_hash(F.col("t"), F.col("u"), F.col("ti"))).collect()]
    want = [hashlib.sha256("|".join(x or "" for x in row).encode("utf-8")).hexdigest()
            for row in rows]
    assert got == want
    assert got[0] == "74b6eb058c9c318f3d541bbe7aca3525051cb74f9b8a8c6075ca6e2db28260c3"


def test_two_spellings_of_one_instant_give_two_keys(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00.5Z",), ("2024-01-01T00:00:00.500Z",)], "t string")
    keys = {r[0] for r in df.select(activity_hash(F.col("t"), F.lit(None), F.lit(None))).collect()}
    assert len(keys) == 2


def test_activity_type(spark):
    titles = ["Watched a video", "SEARCHED for cats", "Searched for x", "Liked", None, "",
              " leading space", "Watched nbsp", "Visited site"]
    assert one_column(spark, titles, activity_type) == [
        "watched", "searched for", "searched for", "liked", "unknown", "unknown", "",
        "watched nbsp", "visited"]


def test_content_type_first_rule_wins(spark):
    rows = [(True, "Watched Promo #Shorts", "https://x/watch?v=DDDDDDDDDD4"),
            (False, "Viewed a post", "https://x/post/abc"),
            (False, "Watched Clip", "https://x/shorts/DDDDDDDDDD4"),
            (False, "Watched Clip #SHORTS", "https://x/watch?v=DDDDDDDDDD4"),
            (False, "Watched Song", "https://x/watch?v=AAAAAAAAAA1"),
            (False, "Watched a removed video", None),
            (False, None, None),
            (False, "Watched", "https://x/WATCH?V=abc")]
    df = spark.createDataFrame(rows, "ad boolean, t string, u string")
    got = df.select(content_type(F.col("ad"), F.col("t"), F.col("u")),
                    is_short(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        ("ad", True), ("post", False), ("short", False), ("short", True), ("video", False),
        ("other", False), ("other", False), ("other", False)]


@pytest.mark.parametrize("text,seconds", [
    ("PT3M20S", 200), ("PT1H2M3S", 3723), ("P0D", 0), ("P1DT1S", 86401), ("PT45S", 45),
    ("PT", 0), ("P", 0), ("P1DT2H", 93600), ("P1W", None), ("PT1.5S", None), ("", None),
    (None, None), ("pt1m", None), ("P1M", None), ("PT99999999999S", 99999999999),
    ("PT99999999999999999999S", None)])
def test_iso_durations(spark, text, seconds):
    assert one_column(spark, [text], iso_duration_seconds) == [seconds]


def test_parse_instant_and_local_wall_clock(spark):
    texts = ["2023-12-31T20:59:59.999Z", "2023-12-31T21:00:00Z", "2024-01-02T09:00:00.1+00:00",
             "2024-01-02T09:00:00.123456-02:30", "2024-02-30T10:00:00Z", "2024",
             "2024-01-02 09:00:00", "2024-01-02T09:00:00", "yesterday", "", None,
             "2024-01-02T09:00:00.1234567Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_instant(F.col("t")).alias("i")).select(
        F.date_format(F.col("i"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("utc"),
        local_wall_clock(F.col("i")).alias("eat")).collect()
    utc = [r["utc"] for r in got]
    assert utc == ["2023-12-31 20:59:59.999000", "2023-12-31 21:00:00.000000",
                   "2024-01-02 09:00:00.100000", "2024-01-02 11:30:00.123456",
                   None, None, None, None, None, None, None, None]
    assert got[0]["eat"] == dt.datetime(2023, 12, 31, 23, 59, 59, 999000)
    assert got[1]["eat"] == dt.datetime(2024, 1, 1, 0, 0)


def test_wall_clock_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2023-12-31T21:00:00Z",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(local_wall_clock(parse_instant(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 1, 1, 0, 0)


def test_video_id_from_url(spark):
    urls = ["https://www.youtube.com/watch?v=AAAAAAAAAA1",
            "https://www.youtube.com/watch?feature=share&v=BBBBBBBBBB2&t=30s",
            "https://youtu.be/CCCCCCCCCC3?si=x", "https://x/embed/DDDDDDDDDD4",
            "https://x/v/EEEEEEEEEE5", "https://x/shorts/FFFFFFFFFF6",
            "https://x/watch?v=short&v=GGGGGGGGGG7", "https://x/watch?v=HHHHHHHHHH",
            "https://x/results?search_query=v", None, "https://x/watch?V=IIIIIIIIII9"]
    assert one_column(spark, urls, video_id_from_url) == [
        "AAAAAAAAAA1", "BBBBBBBBBB2", "CCCCCCCCCC3", "DDDDDDDDDD4", "EEEEEEEEEE5",
        "FFFFFFFFFF6", "GGGGGGGGGG7", None, None, None, None]


def test_display_title(spark):
    titles = ["Watched Song one", "watched Song", "SEARCHED FOR  spark", "Liked it",
              "Watchedx", None, "Shared\tlink", "Song"]
    assert one_column(spark, titles, display_title) == [
        "Song one", "Song", "spark", "it", "Watchedx", "", "link", "Song"]


def test_slugs(spark):
    raw = ["  Hearth-TV ", "0000123", "a", "ab", "Bad_slug", "-ab", "ab-", "x" * 32, "x" * 33,
           None, "\tmixed\n"]
    df = spark.createDataFrame([(r,) for r in raw], "p string")
    got = [tuple(r) for r in df.select(normalized_slug(F.col("p")).alias("s")).select(
        "s", is_valid_slug(F.col("s"))).collect()]
    assert got == [("hearth-tv", True), ("0000123", True), ("a", False), ("ab", True),
                   ("bad_slug", False), ("-ab", False), ("ab-", False), ("x" * 32, True),
                   ("x" * 33, False), (None, False), ("mixed", True)]
