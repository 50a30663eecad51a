"""Approximate nearest neighbours by NN-descent and greedy search in the graph that it builds.

A neighbour of a neighbour is likely to be a neighbour. Every vector starts with the nearest of two small
random groups. In each round, all vectors that have one neighbour in common, in either direction, meet and
are compared, and each keeps the nearest it has found. Pairs that both knew their common neighbour in the round
before have met already. Rounds end when few neighbours change.

A query starts from its own neighbours and looks at the neighbours of the nearest found so far, until all
of these have been looked at. The best are then ranked by their exact distance.

Equal vectors are one node of the graph, which remembers as many of their ids as any answer can hold. A node
that is near to very many others is met in groups of bounded size, dealt anew in every round. While the graph is
built and searched, vectors travel as one byte per component with a common factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.llm.vectors import components, finite_vectors
from watchlens.session import stage, staging

NEIGHBOURS = 24
STARTING = 128  # vectors in a random group
MEETING = 128  # vectors that meet in one group at most
PROPOSED = 6  # new neighbours that a group proposes to each of its vectors
ROUNDS = 10
SETTLED = 0.1  # share of new neighbours at which rounds end
BEAM = 224
FOUND = "node long, near long, distance float"


def shrunk(vectors: np.ndarray) -> np.ndarray:
    """A factor and one signed byte per component for each vector, as rows of bytes."""
    factors = (np.abs(vectors).max(1, keepdims=True) / 127).astype(np.float32)
    signed = np.rint(vectors / np.maximum(factors, np.finfo(np.float32).tiny)).clip(-127, 127).astype(np.int8)
    return np.hstack([factors.view(np.uint8), signed.view(np.uint8)])


def restored(codes: pa.Array) -> np.ndarray:
    """Vectors from their bytes."""
    size = len(codes[0].as_py())
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, size)
    return rows[:, 4:].view(np.int8) * rows[:, :4].copy().view(np.float32)


def squared_distances(one: np.ndarray) -> np.ndarray:
    """Between all rows; a row is infinitely far from itself."""
    squares = (one ** 2).sum(1)
    found = np.maximum(squares[:, None] + squares - 2 * one @ one.T, 0)
    np.fill_diagonal(found, np.inf)
    return found


def met(members: np.ndarray, vectors: np.ndarray, farthest: np.ndarray, fresh: np.ndarray,
        most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each member of a group learns: node, near and distance of its nearest others, ``most`` at most.

    Pairs that are not ``fresh`` on either side have met before, and others must be nearer than the
    farthest neighbour that the member has.
    """
    squares = squared_distances(vectors)
    squares[(squares >= farthest[:, None]) | ~(fresh[:, None] | fresh)] = np.inf
    most = min(most, len(members) - 1)
    near = np.argpartition(squares, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(squares, near, 1)
    useful = np.isfinite(found)
    return np.repeat(members, most)[useful.ravel()], members[near][useful], found[useful]


def _meet(members: DataFrame, most: int) -> DataFrame:
    """Compares the members of each group: group, part, node, code, farthest, fresh.

    A node that is there twice, as a neighbour in both directions, has met the others only if both say so.
    """
    names = ("group", "part", "node", "farthest", "fresh")

    def learn(rows: dict[str, np.ndarray], codes: pa.Array) -> Iterator[pa.RecordBatch]:
        begins = (np.diff(rows["group"]) != 0) | (np.diff(rows["part"]) != 0)
        again = np.flatnonzero(~begins & (np.diff(rows["node"]) == 0))
        rows["fresh"][again] |= rows["fresh"][again + 1]
        kept = np.delete(np.arange(len(codes)), again + 1)
        edges = np.searchsorted(kept, np.flatnonzero(begins) + 1)
        rows = {name: column[kept] for name, column in rows.items()}
        vectors, found = restored(codes.take(pa.array(kept))), []
        for at, end in zip(np.append(0, edges), np.append(edges, len(kept))):
            if end - at > 1 and rows["fresh"][at:end].any():
                found.append(met(rows["node"][at:end], vectors[at:end], rows["farthest"][at:end],
                                 rows["fresh"][at:end], most))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*found)], ["node", "near", "distance"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group of a batch may go on in the next
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
                [held, pa.Table.from_batches([batch])])
            if table.num_rows:
                group, part = table["group"].to_numpy(), table["part"].to_numpy()
                cut = int(np.flatnonzero((group != group[-1]) | (part != part[-1])).max(initial=-1)) + 1
                if cut:
                    whole = table.slice(0, cut).combine_chunks()
                    yield from learn({n: np.array(whole[n]) for n in names}, whole["code"])
                held = table.slice(cut)
        if held is not None and held.num_rows:
            held = held.combine_chunks()
            yield from learn({n: np.array(held[n]) for n in names}, held["code"])

    return members.repartition("group", "part").sortWithinPartitions("group", "part", "node").select(
        *names, "code").mapInArrow(meet, FOUND)


def _nearest(found: DataFrame, most: int) -> DataFrame:
    """Every node's nearest neighbours: node, links (near, distance, fresh), farthest."""
    ranked = found.groupBy("node", "near").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("node").orderBy("distance", "near")
    kept = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return kept.groupBy("node").agg(
        F.collect_list(F.struct("near", "distance", "fresh")).alias("links"),
        F.when(F.count("*") < most, float("inf")).otherwise(F.max("distance")).cast("float").alias("farthest"))


def _dealt(node: Column, turn: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(turn)), parts)


def build_graph(codes: DataFrame, most: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """The nearest neighbours of every node: node, links (an array of near, distance and fresh), farthest, code.

    ``codes`` has distinct nodes and their codes. Distances are squared. A single node has no neighbours
    and is missing.
    """
    spark = codes.sparkSession
    groups = F.lit(-(-max(codes.count(), 1) // STARTING))
    start = None
    for turn in range(2):
        met_first = _meet(codes.select(
            _dealt(F.col("node"), -1 - turn, groups).alias("group"), F.lit(0).alias("part"), "node", "code",
            F.lit(float("inf")).cast("float").alias("farthest"), F.lit(True).alias("fresh")), most // 2)
        start = met_first if start is None else start.unionByName(met_first)
    graph = stage(spark, _nearest(start.withColumn("fresh", F.lit(True)), most).join(codes, "node"),
                  "neighbours")
    for turn in range(rounds):
        links = graph.select("node", "code", "farthest", F.explode("links").alias("link")).select(
            "node", "code", "farthest", "link.*")
        share = links.agg(F.avg(F.col("fresh").cast("int"))).first()[0]
        if share is None or share < SETTLED:
            break
        followers = links.select(F.col("near").alias("group"), "node", "code", "farthest", "fresh")
        followed = links.select(F.col("node").alias("group"), F.col("near").alias("node"), "fresh").join(
            graph.select("node", "code", "farthest"), "node").select(followers.columns)
        crowded = links.groupBy(F.col("near").alias("group")).agg(F.count("*").alias("n")).where(
            F.col("n") > MEETING - most)
        parts = F.ceil((F.coalesce("n", F.lit(0)) + most) / MEETING)
        found = _meet(followers.unionByName(followed).join(crowded, "group", "left").withColumn(
            "part", _dealt(F.col("node"), turn, parts)), PROPOSED)
        known = links.select("node", "near", "distance", F.lit(False).alias("fresh"))
        graph = stage(spark, _nearest(known.unionByName(found.withColumn("fresh", F.lit(True))), most).join(
            codes, "node"), "neighbours")
    return graph


def _compared(pairs: DataFrame) -> DataFrame:
    """Adds the squared distance between code and other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = restored(batch.column("code")) - restored(batch.column("other"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("query"), batch.column("near"), pa.array((apart ** 2).sum(1), pa.float32())],
                    ["query", "near", "distance"])

    return pairs.select("query", "near", "code", "other").mapInArrow(
        compare, "query long, near long, distance float")


def search_graph(graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """The nearest nodes that a greedy search finds for each query, a node of the graph: query, near.

    The search holds the ``beam`` nearest nodes and ends when it has looked at the neighbours of all.
    """
    spark = graph.sparkSession
    order = Window.partitionBy("query").orderBy("distance", "near")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= beam).drop("rank")

    nodes = graph.select(F.col("node").alias("near"), F.col("code").alias("other"),
                         F.transform("links", lambda link: link["near"]).alias("next"))
    own = queries.select(F.col("node").alias("query")).distinct().join(
        graph.withColumnRenamed("node", "query"), "query")
    codes = stage(spark, own.select("query", "code"), "query-codes")
    held = stage(spark, best(own.select("query", F.explode("links").alias("link")).select(
        "query", "link.near", "link.distance", F.lit(False).alias("seen"))), "search")
    while True:
        ahead = held.where("not seen").join(nodes, "near").select("query", F.explode("next").alias("near"))
        new = ahead.where("near != query").distinct().join(held, ["query", "near"], "left_anti")
        found = _compared(new.join(nodes.drop("next"), "near").join(codes, "query"))
        held = stage(spark, best(held.withColumn("seen", F.lit(True)).unionByName(
            found.withColumn("seen", F.lit(False)))), "search")
        if held.where("not seen").isEmpty():
            return held.select("query", "near")


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 10, length: int | None = None) -> DataFrame:
    """The nearest other vectors found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding, an array of numbers; other columns are ignored. ``is_query``
    chooses the queries among them. The score is the Euclidean distance of the original vectors in double
    precision; equal ones are ranked by vec_id.

    Vectors that are null, zero, hold a null or non-finite component, have no vec_id or another length than
    ``length`` (by default that of the smallest vec_id) take no part. Repeated rows count once, and a query never
    finds its own id. A query without others has no rows, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept, length = finite_vectors(vectors.where("vec_id is not null"), length)
    rows = kept.where(F.exists("embedding", lambda x: x != 0)).groupBy(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding").agg(
        F.max(F.coalesce(is_query, F.lit(False))).alias("asks"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    with staging(spark) as keep:
        copies = keep(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= nearest + 1)
                      .withColumn("node", F.first("vec_id").over(same)), "distinct-vectors")
        nodes = copies.where("copy = 1").select("node", "embedding")
        if nodes.isEmpty():
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        asking = keep(rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").join(
            nodes, "embedding").select("query_id", F.col("node").alias("query")), "queries")

        def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    held = shrunk(components(batch.column("embedding"), length))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("node"), pa.array([row.tobytes() for row in held], pa.binary())],
                        ["node", "code"])

        codes = keep(nodes.mapInArrow(shrink, "node long, code binary"), "vector-codes")
        graph = build_graph(codes)
        found = search_graph(graph, asking.select(F.col("query").alias("node")))
        near = found.unionByName(asking.select("query", F.col("query").alias("near")).distinct())

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    apart = components(batch.column("one"), length) - components(batch.column("other"), length)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("query"), batch.column("near"), pa.array(np.sqrt((apart ** 2).sum(1)))],
                        ["query", "near", "score"])

        scored = near.join(nodes.toDF("near", "other"), "near").join(nodes.toDF("query", "one"), "query").select(
            "query", "near", "one", "other").mapInArrow(measure, "query long, near long, score double")
        order = Window.partitionBy("query").orderBy("score", "vec_id")
        ranked = scored.join(copies.select(F.col("node").alias("near"), "vec_id"), "near").withColumn(
            "place", F.row_number().over(order)).where(F.col("place") <= nearest + 1)
        again = Window.partitionBy("query_id", "query").orderBy("place")
        return stage(spark, asking.join(ranked, "query").where("vec_id != query_id").withColumn(
            "rank", F.row_number().over(again)).where(F.col("rank") <= nearest).select(
            "query_id", "rank", "vec_id", "score"), "nearest-vectors")
