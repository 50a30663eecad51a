"""Exact duplicate detection by deterministic block naming.

Each text is cut into blocks of a fixed size. Equal blocks get one integer name, equal pairs of
adjacent names get one name on the next level, and so on until every document carries a single
name. Two documents share it exactly when their texts are equal: a name stands for the whole
content below it, never for a hash of it.

Block texts cross the network once, when the distinct blocks are sorted and numbered. The join
back to the documents uses 128-bit fingerprints, after a check that no two different blocks share
one; if two ever do, the pass is repeated with another fingerprint seed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.session import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _blocks(text: Column, block_chars: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(seed), block).alias("b"))


def _numbered(keys: DataFrame, order: list[str]) -> DataFrame:
    """Distinct keys with an integer each; stage the result, as the numbers hold for one run."""
    return keys.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(docs: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their blocks' fingerprints, and the name of each fingerprint."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    for seed in count(1):
        blocks = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))
        names = stage(spark, _numbered(
            blocks.select(_fingerprint(F.col("block"), seed).alias("mark"), "block").distinct(),
            ["block"]).select("mark", "name"), "block-names")
        if names.groupBy("mark").count().where("count > 1").isEmpty():
            break
    marked = stage(spark, texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars),
                    lambda block: _fingerprint(block, seed)).alias("marks")), "block-marks")
    return marked, names


def text_identities(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """One row per input row: row, doc_id, text_sha256, and (level, name), its text's identity."""
    spark = docs.sparkSession
    marked, names = _name_blocks(docs, block_chars)
    held = stage(spark, marked.select("row", F.size("marks").alias("n"),
                                      F.posexplode("marks").alias("pos", "mark"))
                 .join(names, "mark").select("row", "n", "pos", "name"), "names-0")
    finished = []
    for level in count():
        finished.append(held.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        longer = held.where("n > 1")
        if longer.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = stage(spark, longer.groupBy(
            "row", F.ceil(F.col("n") / 2).cast("int").alias("n"),
            F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
                F.max(F.when(even, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")),
            f"pairs-{level}")
        pair_names = stage(spark, _numbered(pairs.select("left", "right").distinct(),
                                            ["left", "right"]), f"pair-names-{level}")
        held = stage(spark, pairs.join(pair_names, ["left", "right"])
                     .select("row", "n", "pos", "name"), f"names-{level + 1}")
    identities = finished[0]
    for part in finished[1:]:
        identities = identities.unionByName(part)
    return marked.drop("marks").join(identities, "row")


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the group), group_size,
    kept, text_sha256 (of the normalised text). Texts are equal when they are identical after each
    run of white space became one space; a null text equals an empty one. A null doc_id stays only
    where its whole group has none. If the smallest doc_id is repeated in a group, one of its rows
    stays. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = stage(spark, text_identities(docs, block_chars), "identities")
    groups = stage(spark, rows.groupBy("level", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size")), "identity-groups")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """The documents without the rows that ``exact_duplicates`` drops, all columns unchanged.

    Of rows that repeat both doc_id and text, one stays.
    """
    def key(doc_id: Column) -> Column:
        return F.coalesce(doc_id.cast("string"), F.lit(""))

    kept = exact_duplicates(docs, block_chars).where("kept").select(
        key(F.col("doc_id")).alias("id"), F.col("text_sha256").alias("sha"))
    rows = docs.select(key(F.col("doc_id")).alias("id"),
                       F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("sha"),
                       F.struct("*").alias("doc"))
    again = Window.partitionBy("id", "sha").orderBy("id")
    return (rows.join(kept, ["id", "sha"], "left_semi")
            .withColumn("again", F.row_number().over(again)).where("again = 1").select("doc.*"))
