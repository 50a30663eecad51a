"""Column expressions shared by the operators: all built-in Spark functions, no Python UDFs."""

from watchlens.functions.durations import iso_duration_seconds
from watchlens.functions.keys import activity_hash
from watchlens.functions.slugs import is_valid_slug, normalized_slug
from watchlens.functions.text import (activity_type, content_type, display_title, is_short,
                                      video_id_from_url)
from watchlens.functions.times import local_wall_clock, parse_instant, period

__all__ = [
    "activity_hash", "activity_type", "content_type", "display_title", "is_short",
    "is_valid_slug", "iso_duration_seconds", "local_wall_clock", "normalized_slug",
    "parse_instant", "period", "video_id_from_url",
]
