"""Classification of export entries from their title and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers that precede an 11-character video id in a URL, and the id itself.
VIDEO_ID_PATTERN = r"(?:v=|/embed/|/v/|youtu\.be/|/shorts/)([A-Za-z0-9_-]{11})"

# Verbs removed from the front of a title for display, in any case, with the white space after.
DISPLAY_VERBS = ("Watched", "Liked", "Viewed", "Searched for", "Dismissed", "Shared", "Visited")
_DISPLAY_PATTERN = r"(?iU)^(?:" + "|".join(DISPLAY_VERBS) + r")\s+"


def video_id_from_url(url: Column) -> Column:
    """The id after the leftmost marker that is followed by 11 id characters, else null."""
    return F.nullif(F.regexp_extract(url, VIDEO_ID_PATTERN, 1), F.lit(""))


def activity_type(title: Column) -> Column:
    """The title's first word before an ordinary space, lower-cased.

    Only U+0020 separates, so a no-break space stays inside the word. ``searched`` becomes
    ``searched for``; a null or empty title is ``unknown``.
    """
    first = F.lower(F.substring_index(title, " ", 1))
    return (F.when(title.isNull() | (title == ""), F.lit("unknown"))
            .when(first == "searched", F.lit("searched for"))
            .otherwise(first))


def is_short(title: Column) -> Column:
    """Shorts by title tag only: the lower-cased title contains ``#shorts``."""
    return F.lower(F.coalesce(title, F.lit(""))).contains("#shorts")


def content_type(is_ad: Column, title: Column, url: Column) -> Column:
    """ad, post, short, video or other; the first rule that holds wins."""
    u = F.coalesce(url, F.lit(""))
    return (F.when(is_ad, F.lit("ad"))
            .when(u.contains("/post/"), F.lit("post"))
            .when(is_short(title) | u.contains("/shorts/"), F.lit("short"))
            .when(u.contains("/watch") & u.contains("v="), F.lit("video"))
            .otherwise(F.lit("other")))


def display_title(title: Column) -> Column:
    """The title without its leading verb and the Unicode white space after it; '' for null."""
    return F.regexp_replace(F.coalesce(title, F.lit("")), _DISPLAY_PATTERN, "")
