"""Sharding by sampled splitters.

Records are ordered by a key whose upper bits come from a hash of the text and whose lower bits come
from a hash of the row. A sample in which a record's chance grows with its size gives the quantiles
of that order, which cut it into many small ranges of about equal bytes. Ranges that still hold too
much are cut again by a sample of their own. The largest range first, each then goes to the emptiest shard.

Equal texts are neighbours. A group of them that would fill a range by itself has ranges of its own, however
many it needs, and these go to one shard together, unless the group is larger than a shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.session import stage

ROW_BITS = 20
RANGES_PER_SHARD = 64
RANGE_BYTES = 1 << 30
SAMPLES_PER_RANGE = 40
OVERFULL = 2.0


def _splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantile boundaries of the key, from a sample weighted by size.

    The sample has about SAMPLES_PER_RANGE rows per range. A record larger than the sampling step
    is always in it and counts with its full size.
    """
    step = total / (ranges * SAMPLES_PER_RANGE)
    chance = (F.shiftrightunsigned(F.xxhash64("row"), 11) + 0.5) / float(1 << 53)
    sample = records.where(chance * step < F.col("size")).select(
        "key", F.greatest("size", F.lit(step)).alias("weight")).toPandas().sort_values("key")
    reached = sample["weight"].cumsum().to_numpy()
    wanted = np.arange(1, ranges) * (reached[-1] / ranges if len(reached) else 0)
    keys = sample["key"].to_numpy(np.int64)[np.searchsorted(reached, wanted)] if len(reached) else []
    return np.unique(np.asarray(keys, np.int64))


def _heavy_groups(records: DataFrame, least: float) -> pd.DataFrame:
    """The first key and the bytes of each group of equal texts over ``least`` bytes."""
    start = F.shiftleft(F.shiftright("key", ROW_BITS), ROW_BITS)
    return records.groupBy(start.alias("start")).agg(F.sum("size").alias("bytes")).where(
        F.col("bytes") > least).toPandas()  # fewer than all bytes / least


def _between_groups(splitters: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    """Moves splitters to the start of their group of equal texts, but for those in ``heavy`` groups."""
    starts = splitters >> ROW_BITS << ROW_BITS
    return np.unique(np.where(np.isin(starts, heavy), splitters, starts))


def _placed(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Adds each record's range: the number of splitters at or before its key."""
    shared = records.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(), "right").astype(np.int32))

    return records.withColumn("range", place("key"))


def _cut_ranges(records: DataFrame, total: int, ranges: int, shards: int) -> tuple[DataFrame, pd.DataFrame]:
    """The records with their ranges, and every range's bytes, rows and unit: what must share its shard."""
    heavy = _heavy_groups(records, total / ranges)
    starts = heavy["start"].to_numpy(np.int64)
    together = starts[heavy["bytes"] <= total / shards]
    ends = starts + (1 << ROW_BITS)
    splitters = np.union1d(_between_groups(_splitters(records, total, ranges), starts),
                           np.append(starts, ends[ends > starts]))
    most = OVERFULL * total / ranges
    while True:
        placed = _placed(records, splitters)
        filled = placed.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"),
            F.min("key").alias("first"), F.max("key").alias("last")).toPandas().sort_values("range")
        first, last = (filled[name].to_numpy(np.int64) for name in ("first", "last"))
        group = first >> ROW_BITS << ROW_BITS
        divisible = (last >> ROW_BITS << ROW_BITS > group) | np.isin(group, starts) & (last > first)
        overfull = filled[(filled["bytes"] > most) & divisible]
        inside = placed.where(F.col("range").isin(overfull["range"].tolist()))
        more = splitters if overfull.empty else np.union1d(splitters, _between_groups(_splitters(
            inside, int(overfull["bytes"].sum()),
            int(np.ceil(2 * overfull["bytes"].sum() / most)) + len(overfull)), starts))
        if len(more) == len(splitters):
            return placed, filled.assign(unit=np.where(np.isin(group, together), group, first))
        splitters = more


def _emptiest_first(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit of ranges."""
    held = [(0, shard) for shard in range(shards)]
    found = np.zeros(len(sizes), np.int32)
    for at in np.argsort(-sizes, kind="stable"):
        size, found[at] = held[0]
        heapq.heapreplace(held, (size + int(sizes[at]), int(found[at])))
    return found


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deals all documents to shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text plus 1, so that null and empty texts count.

    Returns doc_id, size, text_crc32, law (``bytes``: the sizes of the shards are what is kept
    equal), shard (from 0), slot (place in the shard, without gaps), grown_shard (null, as another
    number of shards deals everything anew). Repeated rows are dealt one by one. An empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = stage(spark, docs.select(
        "doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row")).select(
        "doc_id", "row", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64("text"), ROW_BITS), ROW_BITS).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64("row"), 64 - ROW_BITS)).alias("key")), "shard-keys")
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * max(RANGES_PER_SHARD, -(-total // (shards * RANGE_BYTES)))
    placed, filled = _cut_ranges(records, max(total, 1), ranges, shards)
    units = filled.groupby("unit")["bytes"].sum()
    filled["shard"] = filled["unit"].map(dict(zip(units.index, _emptiest_first(units.to_numpy(np.int64), shards))))
    filled["shard"] = filled["shard"].astype(np.int32)
    filled["first_slot"] = filled.groupby("shard")["rows"].cumsum() - filled["rows"]
    starts = spark.createDataFrame(filled[["range", "shard", "first_slot"]],
                                   "range int, shard int, first_slot long")
    inside = Window.partitionBy("range").orderBy("key", "row")
    return (placed.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "range")  # one row per range
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
