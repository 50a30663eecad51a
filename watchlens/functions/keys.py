"""The idempotency key of an activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def activity_hash(time_text: Column, title_url: Column, title: Column) -> Column:
    """Lower-case hex SHA-256 of ``time|url|title`` over the raw text, nulls as empty text.

    The raw time spelling is hashed, so two spellings of one instant are two keys. Each part is
    coalesced first because ``concat_ws`` would skip a null and shift the separators.
    """
    parts = [F.coalesce(c, F.lit("")) for c in (time_text, title_url, title)]
    return F.sha2(F.concat_ws("|", *parts), 256)
