"""Entry points: each reads the tables of a folder and applies one operator to all of their rows.

Models learn from the rows whose id falls outside a held-out share, so that a result can be checked
on the others.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.llm import (
    block_codes, block_names, byte_cnn, heap_means, html_layout, lattice, mixing, neighbour_graph,
    order_minhash, packing, quality_rules, splitters, toxic_spans)


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from the folder that the driver found it in."""
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed part, from 0, for every doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def lattice_scores_run(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; a tenth is held out."""
    return lattice.score_texts(_table(spark, tables, "documents"), _fold(10) != 0)


def source_mix_run(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of one and a half times all words takes from every document."""
    return mixing.mix_report(_table(spark, tables, "documents"))


def exact_duplicates_run(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return block_names.exact_duplicates(_table(spark, tables, "documents"))


def quality_report_run(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, tables, "documents"))


def toxicity_field(spark: SparkSession, tables: str) -> toxic_spans.TokenField:
    """The field learnt from the labelled documents outside the held-out fifth."""
    return toxic_spans.learn_field(_table(spark, tables, "documents"),
                                   _table(spark, tables, "labels").where(_fold(5) != 0))


def toxicity_run(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    scored = toxic_spans.score_toxicity(_table(spark, tables, "documents"),
                                        toxicity_field(spark, tables))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def near_duplicates_run(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and which one stays."""
    return order_minhash.near_duplicates(_table(spark, tables, "documents")).drop("text_hash")


def shards_run(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of sixteen shards of nearly equal bytes."""
    return splitters.shard_documents(_table(spark, tables, "documents"), shards=16)


def page_texts_run(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page."""
    return html_layout.extract_text(_table(spark, tables, "pages"))


def packed_sequences_run(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"))


def languages_run(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third is held out."""
    docs = _table(spark, tables, "documents")
    network = byte_cnn.learn_languages(docs.where(_fold(3) != 1))
    found = byte_cnn.identify_languages(docs, network)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def vector_clusters_run(spark: SparkSession, tables: str) -> DataFrame:
    """The k-means cluster of every vector with 64 components."""
    return heap_means.cluster_vectors(_table(spark, tables, "embeddings"), length=64)


def vector_codes_run(spark: SparkSession, tables: str) -> DataFrame:
    """The 16-byte code of every vector and what it loses, by itself and over its label."""
    coded, books = block_codes.encode_vectors(_table(spark, tables, "embeddings"))
    named = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.equal_null("label", "of")).select(
        "vec_id", "code", "error", "label_error", F.lit(named).alias("codebooks_sha256"))


def nearest_vectors_run(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    return neighbour_graph.nearest_vectors(
        _table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, nearest=10)
