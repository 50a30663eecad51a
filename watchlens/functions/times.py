"""Instants and local wall-clock time.

Both values are derived from the export's ISO-8601 text without consulting the session time
zone: the instant is parsed with its explicit offset, and the wall clock is the epoch plus the
instant's microseconds plus a fixed offset, computed on ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchlens.schemas import LOCAL_OFFSET_MINUTES

# Full date and time, optional 1-6 fraction digits, then Z or +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """The instant named by the text, or null for a date only, a missing zone or 30 February."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(text, F.lit(_ISO_FORMAT)))


def local_wall_clock(instant: Column, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """The wall clock at a fixed UTC offset as ``timestamp_ntz`` (no daylight saving)."""
    micros = F.unix_micros(instant) + F.lit(offset_minutes * 60_000_000)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def period(wall_clock: Column) -> Column:
    """The ``YYYY-MM`` month of a wall-clock time."""
    return F.date_format(wall_clock, "yyyy-MM")
