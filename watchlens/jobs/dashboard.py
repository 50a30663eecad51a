"""The nightly dashboard refresh: every report for every person, each written as a table.

Reports read the stored history once per report with pruned columns; nothing is cached
between them, so memory use does not grow with the number of reports. The reports are
independent Spark jobs and are submitted from a few threads at once, so short jobs overlap
instead of leaving executors idle between them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.operators.filters import watched_videos
from watchlens.plans import audience, channels, overview, rankings

Report = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

# Report name -> builder of (history, watched videos, categories).
DASHBOARD_REPORTS: dict[str, Report] = {
    "headline_stats": lambda h, v, c: overview.headline_stats(h),
    "content_mix": lambda h, v, c: overview.content_mix(h),
    "videos_per_day": lambda h, v, c: overview.videos_per_day(h),
    "watch_time": lambda h, v, c: overview.watch_time(v),
    "duration_coverage": lambda h, v, c: overview.duration_coverage(h),
    "region_share": lambda h, v, c: overview.region_share(h),
    "watch_trend": lambda h, v, c: overview.watch_trend(v),
    "time_patterns": lambda h, v, c: overview.time_patterns(v),
    "hour_heatmap": lambda h, v, c: overview.hour_heatmap(v),
    "top_channels": lambda h, v, c: rankings.top_channels(v),
    "top_categories": lambda h, v, c: rankings.top_categories(v, c),
    "category_channels": lambda h, v, c: rankings.category_channels(v),
    "top_countries": lambda h, v, c: rankings.top_countries(v),
    "country_channels": lambda h, v, c: rankings.country_channels(v),
    "most_replayed": lambda h, v, c: rankings.most_replayed(v),
    "music_videos": lambda h, v, c: rankings.music_videos(v),
    "channel_leaderboard": lambda h, v, c: rankings.channel_leaderboard(v, c),
    "music_channels": lambda h, v, c: rankings.music_channels(v),
    "monthly_top_channel": lambda h, v, c: rankings.monthly_top_channel(v),
    "channel_race": lambda h, v, c: rankings.channel_race(v),
    "channel_profile": lambda h, v, c: channels.channel_profile(v, c),
    "channel_search": lambda h, v, c: channels.channel_search(v),
    "channel_discovery": lambda h, v, c: channels.channel_discovery(v),
    "country_mix": lambda h, v, c: overview.country_mix(v),
    "channel_audience": lambda h, v, c: audience.channel_audience(v),
    "global_top_videos": lambda h, v, c: audience.global_top_videos(v),
}


def dashboard_refresh(spark: SparkSession, history: DataFrame, categories: DataFrame,
                      out: str, reports: dict[str, Report] | None = None,
                      concurrent_jobs: int = 4) -> DataFrame:
    """Write every report under ``out/<name>`` and return (report, rows) read back."""
    chosen = DASHBOARD_REPORTS if reports is None else reports
    v = watched_videos(history)

    def write(item: tuple[str, Report]) -> tuple[str, str]:
        name, build = item
        path = f"{out.rstrip('/')}/{name}"
        build(history, v, categories).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        written = list(pool.map(write, chosen.items()))
    counts = None
    for name, path in written:
        rows = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("report"), "rows"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts
