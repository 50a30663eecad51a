"""Per-person, per-channel reports and the nested channel profile.

Every report runs over watched videos with a channel id. A drill-down to one channel filters
after the computation (ranks stay all-time); leaving it out computes every channel in one pass.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions.text import display_title
from watchlens.functions.times import period
from watchlens.operators.topk import asc, desc, top_k
from watchlens.schemas import UNCATEGORIZED

KEY = ["person", "channel_id"]
_YEAR_MICROS = 365.25 * 86400 * 1_000_000


def _with_channel(v: DataFrame) -> DataFrame:
    return v.filter(F.col("channel_id").isNotNull())


def _only(df: DataFrame, channel: str | None) -> DataFrame:
    return df if channel is None else df.filter(F.col("channel_id") == channel)


def listed_category_names(v: DataFrame, categories: DataFrame,
                          name_col: str = "listed_name") -> DataFrame:
    """Add the dimension's name of ``category_id``, null when the id is null or unlisted."""
    names = categories.select(F.col("category_id").alias("_cid"),
                              F.col("category_name").alias(name_col))
    return v.join(names, F.col("category_id") == F.col("_cid"), "left").drop("_cid")


def category_names(v: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` from the dimension; unlisted or null ids become Uncategorized."""
    return (listed_category_names(v, categories, "_cname")
            .withColumn("category_name", F.coalesce("_cname", F.lit(UNCATEGORIZED)))
            .drop("_cname"))


def channel_summary(v: DataFrame, channel: str | None = None) -> DataFrame:
    """Plays, distinct videos, active days, first and last watch and watch seconds per channel.

    Labels are the binary maximum of each column independently. ``span_years`` is the span in
    365.25-day years, rounded half away from zero, at least 1.
    """
    agg = _only(_with_channel(v), channel).groupBy(*KEY).agg(
        F.max("channel_name").alias("channel_name"),
        F.max("channel_image_url").alias("channel_image_url"),
        F.max("channel_country").alias("channel_country"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("video_id").alias("unique_videos"),
        F.count_distinct(F.to_date("time_eat")).alias("active_days"),
        F.min("time_eat").alias("first_watched"),
        F.max("time_eat").alias("last_watched"),
        F.sum("video_duration_seconds").cast("bigint").alias("total_seconds"),
        F.avg("video_duration_seconds").cast("double").alias("avg_seconds"))
    span = F.timestamp_diff("MICROSECOND", F.col("first_watched"), F.col("last_watched"))
    return agg.withColumns({
        "plays_per_video": F.try_divide(F.col("plays").cast("double"), F.col("unique_videos")),
        "span_years": F.greatest(F.lit(1), F.round(span / F.lit(_YEAR_MICROS)).cast("int")),
    })


def channel_monthly(v: DataFrame, channel: str | None = None,
                    category: str | None = None) -> DataFrame:
    """Sparse plays per channel id and local month."""
    rows = _only(_with_channel(v), channel)
    if category is not None:
        rows = rows.filter(F.col("category_id") == category)
    return (rows.groupBy(*KEY, period(F.col("time_eat")).alias("period"))
            .agg(F.count(F.lit(1)).alias("plays")))


def _hour_arrays(rows: DataFrame) -> DataFrame:
    """Per (person, channel_id): ``hourly``, 24 play counts indexed by local hour."""
    sparse = (rows.groupBy(*KEY, F.hour("time_eat").alias("hour"))
              .agg(F.count(F.lit(1)).alias("plays")))
    return sparse.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "plays"))).alias("_by_hour")
    ).select(*KEY, F.transform(F.sequence(F.lit(0), F.lit(23)),
                               lambda h: F.coalesce(F.col("_by_hour")[h], F.lit(0).cast("bigint")))
             .alias("hourly"))


def channel_hourly(v: DataFrame, channel: str | None = None) -> DataFrame:
    """Plays per channel id and local hour, always 24 rows per channel, zero-filled.

    The 24 counts are built per channel from its at most 24 non-empty hours, so no grid of all
    channels by all hours is joined.
    """
    arrays = _hour_arrays(_only(_with_channel(v), channel))
    return arrays.select(*KEY, F.posexplode("hourly").alias("hour", "plays"))


def rank_by_plays(plays: DataFrame) -> DataFrame:
    """Add ``rank`` (1 + channels with more plays) and ``channels`` to (person, channel_id, plays).

    Ranks come from the histogram of play counts per person, which has few distinct values even
    for a person with many channels, instead of a window over all of a person's channels.
    """
    histogram = plays.groupBy("person", "plays").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("person").orderBy(F.col("plays").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("person")
    ranks = histogram.select(
        "person", "plays",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("_n").over(whole).cast("bigint").alias("channels"))
    return plays.join(ranks, ["person", "plays"])


def channel_rank(v: DataFrame, channel: str | None = None) -> DataFrame:
    """Each channel id's all-time rank by plays (ties share a rank) and the person's channels.

    A drill-down to one channel filters after ranking, so its rank is unchanged.
    """
    plays = _with_channel(v).groupBy(*KEY).agg(F.count(F.lit(1)).alias("plays"))
    return _only(rank_by_plays(plays), channel).select(*KEY, "plays", "rank", "channels")


def channel_categories(v: DataFrame, categories: DataFrame, channel: str | None = None,
                       k: int = 6) -> DataFrame:
    """A channel's largest categories by name; ids sharing a name merge."""
    rows = category_names(_only(_with_channel(v), channel), categories)
    counts = rows.groupBy(*KEY, "category_name").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k(counts, KEY, [desc("plays"), asc("category_name")], k)
    return ranked.select(*KEY, "rank", "category_name", "plays")


def channel_top_videos(v: DataFrame, channel: str | None = None, k: int = 8) -> DataFrame:
    """A channel's most-played video ids with labels and last watch, which also breaks ties."""
    rows = _only(_with_channel(v), channel).filter(F.col("video_id").isNotNull())
    counts = rows.groupBy(*KEY, "video_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.max("title").alias("title"),
        F.max("title_url").alias("title_url"),
        F.max("video_thumbnail_url").alias("video_thumbnail_url"),
        F.max("time_eat").alias("last_watched"))
    ranked = top_k(counts, KEY, [desc("plays"), desc("last_watched"), asc("video_id")], k)
    return ranked.select(*KEY, "rank", "video_id", "plays", "title", "title_url",
                         "video_thumbnail_url", "last_watched",
                         display_title(F.col("title")).alias("display_title"))


def channel_profile(v: DataFrame, categories: DataFrame, channel: str | None = None) -> DataFrame:
    """One nested row per channel: summary, rank, monthly and hourly series, categories, videos.

    The rank reuses the summary's play counts, and the monthly and hourly series come from one
    aggregate of plays per (channel, month, hour). Every part has at most one row per channel
    before the joins, and every nested array is bounded: months of history, 24 hours,
    6 categories and 8 videos. A drill-down filters at the end, after ranking.
    """
    rows = _with_channel(v)
    summary = channel_summary(v)
    ranked = rank_by_plays(summary.select(*KEY, "plays")).select(*KEY, "rank", "channels")
    cells = (rows.groupBy(*KEY, period(F.col("time_eat")).alias("period"),
                          F.hour("time_eat").alias("hour"))
             .agg(F.count(F.lit(1)).alias("plays")))
    monthly = (cells.groupBy(*KEY, "period").agg(F.sum("plays").cast("bigint").alias("plays"))
               .groupBy(*KEY)
               .agg(F.array_sort(F.collect_list(F.struct("period", "plays"))).alias("monthly")))
    hours = cells.groupBy(*KEY, "hour").agg(F.sum("plays").cast("bigint").alias("plays"))
    hourly = hours.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "plays"))).alias("_by_hour")
    ).select(*KEY, F.transform(F.sequence(F.lit(0), F.lit(23)),
                               lambda h: F.coalesce(F.col("_by_hour")[h], F.lit(0).cast("bigint")))
             .alias("hourly"))
    cats = (channel_categories(v, categories).groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct("rank", "category_name", "plays")))
                 .alias("_cats"))
            .select(*KEY, F.transform("_cats", lambda c: F.struct(
                c["category_name"].alias("category_name"), c["plays"].alias("plays")))
                .alias("categories")))
    videos = (channel_top_videos(v).groupBy(*KEY)
              .agg(F.array_sort(F.collect_list(F.struct(
                  "rank", "video_id", "plays", "display_title", "title_url",
                  "video_thumbnail_url", "last_watched"))).alias("_videos"))
              .select(*KEY, F.transform("_videos", lambda t: F.struct(
                  *[t[f].alias(f) for f in ("video_id", "plays", "display_title", "title_url",
                                            "video_thumbnail_url", "last_watched")]))
                  .alias("top_videos")))
    profile = (summary.join(ranked, KEY, "left").join(monthly, KEY, "left")
               .join(hourly, KEY, "left").join(cats, KEY, "left").join(videos, KEY, "left"))
    profile = profile.withColumn(
        "top_videos", F.coalesce("top_videos", F.array().cast(videos.schema["top_videos"].dataType)))
    return _only(profile, channel)


def _ilike_pattern(q: str) -> str:
    """``%q%`` keeping ``%`` and ``_`` as wildcards; a backslash escapes only them or itself."""
    cleaned = re.sub(r"(?s)\\(.?)", lambda pair: pair[0] if pair[1] in set("%_\\") else pair[1], q)
    return f"%{cleaned}%"


def channel_search(v: DataFrame, q: str = "", limit: int = 30) -> DataFrame:
    """Channels whose display name matches ``q`` case-insensitively, with play counts.

    Rows are filtered before grouping, so only matching rows count; an empty ``q`` keeps every
    row, null names included. The limit is clamped to 1-100.
    """
    limit = max(1, min(100, int(limit)))
    rows = _with_channel(v)
    q = (q or "").strip()
    if q:
        rows = rows.filter(F.col("channel_name").ilike(_ilike_pattern(q)))
    counts = rows.groupBy(*KEY).agg(
        F.max("channel_name").alias("channel_name"),
        F.max("channel_image_url").alias("channel_image_url"),
        F.max("channel_country").alias("channel_country"),
        F.count(F.lit(1)).alias("plays"))
    ranked = top_k(counts, ["person"], [desc("plays"), asc("channel_id")], limit)
    return ranked.select("person", "rank", "channel_id", "channel_name", "channel_image_url",
                         "channel_country", "plays")


def _one_edit_pattern(q: str) -> str:
    """Matches a text that has ``q`` with one character left out, replaced or put in between."""
    chars = [re.escape(char) for char in q]
    found = {"".join(chars[:i] + middle + chars[i + skipped:]) for i in range(len(chars))
             for middle, skipped in (([], 1), (["."], 1), (["."], 0))}
    return f"(?s){'|'.join(sorted(found))}"


def misspelled_channel_search(v: DataFrame, q: str) -> DataFrame:
    """Channels whose name contains ``q``, or would after one typing error is put right: all, per person.

    White space around ``q`` and the case of both texts do not count; all other characters stand for
    themselves. ``edits`` is 0 for channels that have ``q`` itself under some name, else 1; ``plays`` counts the
    rows with a matching name. An empty ``q`` matches everything. Names are compared once per person and channel.
    """
    q = q.strip().lower()
    names = (_with_channel(v).where(F.col("channel_name").isNotNull())
             .groupBy(*KEY, "channel_name").agg(F.count("*").alias("plays")))
    name = F.lower("channel_name")
    edits = F.when(F.contains(name, F.lit(q)), 0).when(name.rlike(_one_edit_pattern(q)), 1)
    return (names.withColumn("edits", edits).where("edits is not null").groupBy(*KEY)
            .agg(F.min("edits").alias("edits"), F.max("channel_name").alias("channel_name"),
                 F.sum("plays").alias("plays")))


def channel_renames(v: DataFrame) -> DataFrame:
    """Channel ids shown under two or more display names across all people.

    Names are first reduced per (id, name), which is small, so a popular channel's rows are
    combined map-side before any shuffle by id.
    """
    rows = v.filter(F.col("channel_id").isNotNull() & F.col("channel_name").isNotNull())
    per_name = rows.groupBy("channel_id", "channel_name").agg(
        F.min("time_eat").alias("_first_seen"))
    names = (per_name.groupBy("channel_id")
             .agg(F.sort_array(F.collect_list("channel_name")).alias("names"),
                  F.max_by("_first_seen", "channel_name").alias("first_seen_last_name"))
             .filter(F.size("names") >= 2))
    people = rows.groupBy("channel_id").agg(F.count_distinct("person").alias("people"))
    return names.join(people, "channel_id").select(
        "channel_id", "names", "people", "first_seen_last_name")


def channel_discovery(v: DataFrame) -> DataFrame:
    """Per person and local year: channels watched, channels first watched that year, plays.

    A channel's first year is its earliest local year in the person's watched videos, so new
    channels over all years sum to the person's distinct channels.
    """
    per_year = (_with_channel(v).groupBy(*KEY, F.year("time_eat").alias("year"))
                .agg(F.count(F.lit(1)).alias("_plays")))
    first = Window.partitionBy(*KEY)
    marked = per_year.withColumn("_first", F.min("year").over(first))
    return marked.groupBy("person", "year").agg(
        F.count(F.lit(1)).alias("channels"),
        F.count_if(F.col("year") == F.col("_first")).alias("new_channels"),
        F.sum("_plays").cast("bigint").alias("plays"))
