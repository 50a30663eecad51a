"""Another chance for refused rows, once the reason for their refusal is gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlens.jobs.loads import enrich_rows
from watchlens.operators.normalize import normalize
from watchlens.operators.validate import passing_rows, with_reasons
from watchlens.session import stage, staging
from watchlens.sources.exports import read_activity
from watchlens.store.history import append_history
from watchlens.store.quarantine import quarantine_path, read_quarantine
from watchlens.store.tables import replace_partitions

PLACE = ["export_file", "entry_pos"]


def retry_quarantine(spark: SparkSession, store: str, activity_export: DataFrame, export_files: DataFrame,
                     video_items: DataFrame, channel_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Judge every quarantined row again and load those that are sound by now.

    An incremental load never returns to a refused row, as newer rows have moved its person's bookmark past
    it. This job reads the refused entries from their exports once more; only these are enriched.

    Returns per quarantined row: export_file, entry_pos, person (as exported), outcome and the reasons that still
    hold. ``inserted`` rows are new in the history; a ``repeat`` is sound, but its entry was stored already or
    came in with another row; ``refused`` rows stay in the quarantine, as do those whose export is gone.
    Bookmarks stay as they are. The quarantine is rewritten after the history, so a job that stops halfway is finished
    by running it again.
    """
    with staging(spark, keep_after_failure=True) as keep:
        held = keep(read_quarantine(spark, store), "quarantined")
        entries = read_activity(activity_export.join(held.select(*PLACE), PLACE, "left_semi"))
        judged = keep(with_reasons(normalize(enrich_rows(entries, video_items, channel_items)), categories)
                      .withColumnsRenamed({"src_file": "export_file", "src_pos": "entry_pos"}), "judged-again")
        landed = export_files.select("export_file", "landed_at")
        inserted = append_history(
            spark, passing_rows(judged).join(landed, "export_file", "left").withColumnsRenamed(
                {"export_file": "src_file", "entry_pos": "src_pos"}), store, keep)
        new = inserted.select(F.col("src_file").alias("export_file"), F.col("src_pos").alias("entry_pos"),
                              F.lit(True).alias("new"))
        twin = F.row_number().over(Window.partitionBy(*PLACE).orderBy("person_raw"))
        outcome = (F.when(F.size("reasons") > 0, "refused")
                   .when(F.col("new") & (F.col("twin") == 1), "inserted").otherwise("repeat"))
        outcomes = stage(spark, judged.withColumn("twin", twin).join(new, PLACE, "left").select(
            *PLACE, F.col("person_raw").alias("person"), outcome.alias("outcome"), "reasons").unionByName(
            held.join(judged, PLACE, "left_anti").select(
                *PLACE, "person", F.lit("refused").alias("outcome"), "reasons")), "retried")
        now = judged.select(*PLACE, F.col("reasons").alias("now")).dropDuplicates(PLACE)
        compared = keep(held.join(now, PLACE, "left").withColumn("now", F.coalesce("now", "reasons")),
                        "quarantine-compared")
        loads = [row["load"] for row in compared.where("now != reasons").select("load").distinct().collect()]
        if loads:
            replace_partitions(
                compared.where(F.col("load").isin(loads) & (F.size("now") > 0)).select(
                    *PLACE, "person", F.col("now").alias("reasons"), "load"),
                quarantine_path(store), "load", loads)
    return outcomes
