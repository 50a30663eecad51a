"""Audits of the export stream: overlap between exports and rows a bookmark loader loses.

Each export repeats the earlier history, so most of its rows were seen before. Entries that
first appear in an export landed after a newer entry was already exported are late: a loader
that keeps only rows newer than its bookmark never stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def export_overlap_audit(keyed: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per export file: entries, distinct keys, keys seen in an earlier export, new keys.

    ``keyed`` holds export rows of valid people with ``activity_hash`` and ``time``. "Earlier"
    orders a person's exports by landing time, then file name. A key is seen before in a file
    when its first file is not that file.
    """
    landed = export_files.select(F.col("export_file").alias("src_file"), "landed_at")
    rows = keyed.join(landed, "src_file", "left")
    keys = rows.select("person", "src_file", "landed_at", "activity_hash").distinct()
    first = Window.partitionBy("person", "activity_hash")
    marked = keys.withColumn(
        "_first_file", F.min(F.struct("landed_at", "src_file")).over(first)["src_file"])
    per_key = marked.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_first_file") != F.col("src_file")).alias("seen_before"))
    per_row = rows.groupBy("src_file", "person").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    return (per_row.join(per_key, "src_file")
            .select(F.col("src_file").alias("export_file"), "person", "entries",
                    "distinct_keys", "seen_before",
                    (F.col("distinct_keys") - F.col("seen_before")).alias("new_keys"),
                    "min_time", "max_time"))


def late_row_audit(history: DataFrame, valid_rows: DataFrame, export_files: DataFrame,
                   bookmarks: DataFrame) -> DataFrame:
    """Per person: late keys, those at or before the sync bookmark (lost), and their range.

    ``history`` carries each key's first source file. For every export, the latest time held
    by any export of the same person landed strictly earlier is a running maximum over the
    person's exports; a key is late when that maximum is after the key's time.
    """
    landed = export_files.select(F.col("export_file").alias("src_file"),
                                 F.unix_micros("landed_at").alias("_landed"))
    per_export = (valid_rows.groupBy("person", "src_file").agg(F.max("time").alias("_max_time"))
                  .join(landed, "src_file", "left"))
    earlier = Window.partitionBy("person").orderBy("_landed").rangeBetween(
        Window.unboundedPreceding, -1)
    newest_before = per_export.select(
        "person", "src_file", F.max("_max_time").over(earlier).alias("_newest_before"))
    late = (history.join(newest_before, ["person", "src_file"], "left")
            .filter(F.col("_newest_before") > F.col("time"))
            .join(bookmarks, "person", "left"))
    return late.groupBy("person").agg(
        F.count(F.lit(1)).alias("late_keys"),
        F.count_if(F.col("time") <= F.col("last_synced_time")).alias("lost_keys"),
        F.min("time").alias("earliest_late"),
        F.max("time").alias("latest_late"))
