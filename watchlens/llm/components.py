"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.session import stage_large


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("least"))
    return both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the smallest one."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").where("v > least").select(
        F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
        least.select("u", F.col("least").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of every linked node's component: u, v.

    ``links`` has two long columns u and v. Both star steps are repeated until the links stay as they
    are; every node is then tied to the smallest of its component. No step gathers the neighbours of
    a node, and each result is stored, so that a lost executor costs one step at most.
    """
    spark = links.sparkSession
    held = stage_large(spark, links.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(held)
    while True:
        held = stage_large(spark, _small_star(_large_star(held).distinct()).distinct(), "links")
        after = state(held)
        if after == before:
            return held
        before = after
