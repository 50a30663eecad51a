"""Person slugs: the folder name that identifies whose export a file is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2-32 characters of a-z, 0-9 and hyphen, with no hyphen first or last.
SLUG_PATTERN = r"^[a-z0-9][a-z0-9-]{0,30}[a-z0-9]\z"


def normalized_slug(raw: Column) -> Column:
    """Trim surrounding white space (no-break spaces too) and lower-case; digits and their leading zeros stay text."""
    return F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+\z", ""))


def is_valid_slug(slug: Column) -> Column:
    """True for a normalised slug that names a person; null input is invalid."""
    return F.coalesce(slug.rlike(SLUG_PATTERN), F.lit(False))
