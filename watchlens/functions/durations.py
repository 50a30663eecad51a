"""ISO-8601 video durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# P[nD][T[nH][nM][nS]]: every part optional, whole numbers only.
DURATION_PATTERN = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
_UNIT_SECONDS = {1: 86400, 2: 3600, 3: 60, 4: 1}


def iso_duration_seconds(text: Column) -> Column:
    """Whole seconds as bigint; weeks, months, fractions, lower case or empty text give null.

    Missing parts count 0, so ``P0D``, ``P`` and ``PT`` are 0. A sum beyond the bigint range is
    null rather than an error.
    """
    total = F.lit(0).cast("bigint")
    for group, unit in _UNIT_SECONDS.items():
        digits = F.nullif(F.regexp_extract(text, DURATION_PATTERN, group), F.lit(""))
        part = F.coalesce(F.try_multiply(digits.try_cast("bigint"), F.lit(unit).cast("bigint")),
                          F.when(digits.isNull(), F.lit(0).cast("bigint")))
        total = F.try_add(total, part)
    return F.when(text.rlike(DURATION_PATTERN), total)
