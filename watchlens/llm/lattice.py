"""Language-model scores from a subword lattice.

A document is a sequence of words and an end mark. Every word can be cut into pieces of an existing
vocabulary in many ways; its probability is the sum over all of them, computed by a forward
recursion in log space. The vocabulary stays as it is. Its scores are the starting weights of the
pieces, which expectation maximisation then fits to the distinct words of the training documents.

The lattice of a word that the training documents hold has one more arc, which spans the word and
weighs as much as its count, less a discount. The discounts together are the weight of the pieces.

Distinct words are scored once, not once per occurrence. The commonest words (a fixed number) are
looked up in memory; the others meet their counts in a shuffle join.
"""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.session import stage

END = b"\n"  # no word holds a line break
MIX = np.uint64(0x9E3779B97F4A7C15)
HELD_WORDS = 200_000
FLUSH_WORDS = 300_000
CELLS = 400_000


class Pieces(NamedTuple):
    """Pieces as sorted hashes with the base-10 logarithm of their weights."""

    hashes: np.ndarray
    lengths: np.ndarray
    present: np.ndarray
    logs: np.ndarray


def read_vocabulary(path: str) -> dict[bytes, float]:
    """The pieces of a sentencepiece model and their weights.

    A space starts a word and a line break ends it; every single byte is a piece. A model that stores
    merge ranks instead of log probabilities gets weights that fall with the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) \
                and b" " not in piece[1:]:
            scores[piece.lower()] = max(model.get_score(i), scores.get(piece.lower(), -1e9))
    ranked = min(scores.values(), default=0) < -100
    weights = {p: 1 / (10 - s) if ranked else math.exp(s) for p, s in scores.items()}
    least = min(weights.values(), default=1.0)
    weights |= {bytes([b]): weights.get(bytes([b]), least) for b in range(256)}
    return _normalised(weights)


def _normalised(weights: dict[bytes, float]) -> dict[bytes, float]:
    """Weights that sum to 1 over the pieces that start a word, and over those that go on."""
    total = Counter()
    for piece, weight in weights.items():
        total[piece[:1] == b" "] += weight
    return {p: w / total[p[:1] == b" "] for p, w in weights.items()}


def _table(words: list[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length)


def _step(hashed: np.ndarray, added: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ (added.astype(np.uint64) + np.uint64(1))) * MIX
    return hashed ^ (hashed >> np.uint64(29))


def _hash(piece: bytes) -> int:
    hashed = np.zeros(1, np.uint64)
    for byte in piece:
        hashed = _step(hashed, np.array([byte], np.uint8))
    return int(hashed[0])


def piece_table(weights: dict[bytes, float]) -> tuple[list[bytes], Pieces]:
    """The pieces in the order of their hashes, and the table that words are matched against."""
    hashed = {_hash(p): p for p in weights}
    if len(hashed) < len(weights):
        raise ValueError("two pieces share a hash")
    order = [hashed[h] for h in sorted(hashed)]
    hashes = np.array(sorted(hashed), np.uint64)
    present = np.zeros(1 << 22, bool)
    present[hashes >> np.uint64(42)] = True
    return order, Pieces(hashes, np.unique([len(p) for p in order]), present,
                         np.log([weights[p] for p in order]))


def _matches(table: np.ndarray, pieces: Pieces) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(piece length, word, start, piece) of every piece found in words of one length."""
    n, length = table.shape
    hashed, found = np.zeros((n, length), np.uint64), []
    for size in range(1, min(length, int(pieces.lengths[-1])) + 1):
        hashed = _step(hashed[:, :length - size + 1], table[:, size - 1:])
        word, start = np.nonzero(pieces.present[hashed >> np.uint64(42)])
        keys = hashed[word, start]
        at = np.minimum(np.searchsorted(pieces.hashes, keys), len(pieces.hashes) - 1)
        real = pieces.hashes[at] == keys
        found.append((size, word[real], start[real], at[real]))
    return found


def _forward(found: list, shape: tuple[int, int], logs: np.ndarray) -> tuple[np.ndarray, list]:
    """Log probability of every prefix; the edges by piece length as arrays start x word."""
    n, length = shape
    edges = []
    for size, word, start, at in found:
        edge = np.full((length - size + 1, n), -np.inf)
        edge[start, word] = logs[at]
        edges.append(edge)
    alpha = np.full((length + 1, n), -np.inf)
    alpha[0] = 0
    for end in range(1, length + 1):
        into = np.stack([alpha[end - size] + edges[size - 1][end - size]
                         for size in range(1, min(end, len(edges)) + 1)])
        most = into.max(axis=0)
        alpha[end] = most + np.log(np.exp(into - most).sum(axis=0))
    return alpha, edges


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and byte tables of words between their marks, a bounded number at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.nonzero(np.diff(lengths[order]))[0] + 1):
        if len(group):
            length = int(lengths[group[0]])
            for part in np.array_split(group, -(-len(group) * length // CELLS)):
                if len(part):
                    yield part, _table([b" " + words[i] + END for i in part], length)


def word_logs(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Base-10 log probability of each word over all its segmentations."""
    logs = np.empty(len(words))
    for part, table in _by_length(words):
        logs[part] = _forward(_matches(table, pieces), table.shape, pieces.logs)[0][-1]
    return logs / math.log(10)


def expected_pieces(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in the words, by forward and backward recursion."""
    expected = np.zeros(len(pieces.hashes))
    for part, table in _by_length(words):
        found = _matches(table, pieces)
        alpha, edges = _forward(found, table.shape, pieces.logs)
        length = table.shape[1]
        beta = np.full_like(alpha, -np.inf)
        beta[length] = 0
        for at in range(length - 1, -1, -1):
            out = np.stack([edges[size - 1][at] + beta[at + size]
                            for size in range(1, min(length - at, len(edges)) + 1)])
            most = out.max(axis=0)
            beta[at] = most + np.log(np.exp(out - most).sum(axis=0))
        for size, word, start, at in found:
            share = np.exp(alpha[start, word] + pieces.logs[at] + beta[start + size, word]
                           - alpha[length, word])
            expected += np.bincount(at, share, len(expected))
    return expected


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts (word, trained, seen) of a partition, flushed before they grow large."""
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for trained, part in counts.items():
            words, n = list(part), np.fromiter(part.values(), np.int64, len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(n * trained), pa.array(n)],
                ["word", "trained", "seen"])
            part.clear()

    for batch in batches:
        for text, trained in zip(batch.column("text"), batch.column("trained").to_pylist()):
            counts[trained].update((text.as_py() or b"").lower().split())
            counts[trained][END] += 1
            if sum(map(len, counts.values())) > FLUSH_WORDS:
                yield from flush()
    yield from flush()


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word with its count in training documents and in all."""
    return docs.mapInArrow(_count_words, "word binary, trained long, seen long").groupBy("word").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))


def fit_pieces(words: DataFrame, vocabulary: dict[bytes, float], rounds: int = 3,
               prior: float = 100.0) -> Pieces:
    """Fits the weights of the pieces to distinct words.

    The vocabulary's own weights count as ``prior`` observed pieces, so that unseen pieces keep a
    probability. What comes back to the driver has one row per piece at most.
    """
    weights = vocabulary
    for _ in range(rounds):
        order, pieces = piece_table(weights)
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.hashes))
            for batch in batches:
                total += expected_pieces(batch.column("word").to_pylist(), shared.value)
            seen = np.nonzero(total)[0]
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])

        found = words.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(
            F.sum("n").alias("n")).toPandas()
        expected = np.zeros(len(order))
        expected[found["piece"]] = found["n"]
        weights = _normalised({p: n + prior * vocabulary[p] for p, n in zip(order, expected)})
    return piece_table(weights)[1]


class Totals(NamedTuple):
    """Counts over the training documents: tokens, distinct ones, those seen once and twice."""

    tokens: int
    distinct: int
    once: int
    twice: int


def _scored(words: DataFrame, pieces: Pieces, totals: Totals) -> DataFrame:
    """Adds to every word the log probability that counts and pieces give it together."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)
    tokens = max(totals.tokens, 1)
    discount = totals.once / (totals.once + 2 * totals.twice) if totals.twice else 0.5
    discounted = max(totals.distinct * discount / tokens, 1e-9) if totals.tokens else 1.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            counts = batch.column("trained").to_numpy()
            logs = word_logs(words, shared.value) + math.log10(discounted)
            known = counts > 0
            logs[known] = np.log10((counts[known] - discount) / tokens + 10 ** logs[known])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs)],
                                             ["word", "trained", "seen", "log"])

    return words.mapInArrow(score, "word binary, trained long, seen long, log double")


def _lookup(docs: DataFrame, held: DataFrame) -> DataFrame:
    """Sums over the held words of each document, and a row for each of its other words."""
    known = held.toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((
        [bytes(word) for word in known["word"]],
        np.append(np.log10(known["trained"] + 0.1), 0), np.append(known["log"], 0),
        np.append(known["trained"] > 0, False)))
    schema = ("row long, doc_id long, held_out boolean, word binary, n long, n_known long, "
              "base double, score double")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, base, logs, seen = shared.value
        index = {word: i for i, word in enumerate(words)}
        rows = itertools.count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            out: list[list] = [[] for _ in range(8)]
            for text, doc_id, trained in zip(batch.column("text"), batch.column("doc_id").to_pylist(),
                                             batch.column("trained").to_pylist()):
                tokens, row = (text.as_py() or b"").lower().split(), next(rows)
                tokens.append(END)
                at = np.fromiter(map(index.get, tokens, itertools.repeat(-1)), np.int64, len(tokens))
                others = Counter(tokens[i] for i in np.nonzero(at < 0)[0])
                out[0] += [row] * (1 + len(others))
                out[1] += [doc_id] + [None] * len(others)
                out[2] += [not trained] + [None] * len(others)
                out[3] += [None, *others]
                out[4] += [int((at >= 0).sum()), *others.values()]
                out[5] += [int(seen[at].sum())] + [0] * len(others)
                out[6] += [float(base[at].sum())] + [0.0] * len(others)
                out[7] += [float(logs[at].sum())] + [0.0] * len(others)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(out, (
                    pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(),
                    pa.float64(), pa.float64()))],
                ["row", "doc_id", "held_out", "word", "n", "n_known", "base", "score"])

    return docs.mapInArrow(look, schema)


def score_texts(docs: DataFrame, trained: Column, vocabulary: str | None = None,
                rounds: int = 3) -> DataFrame:
    """The model's log probability of every text, beside that of a smoothed word model.

    ``trained`` marks the rows to learn from; ``vocabulary`` is the path of a sentencepiece model,
    by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Returns per row doc_id, held_out, n_tokens (words and the end), n_known (those that the
    training rows hold), train_tokens, base_score (each token's count plus 0.1 over all), score.
    All logarithms have base 10. A null text is empty and has only its end. Repeated rows are scored
    one by one. Without training rows the vocabulary's own weights hold. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"),
                        F.coalesce(trained, F.lit(False)).alias("trained"))
    counted = stage(spark, count_words(texts), "word-counts")
    trained_words = counted.where("trained > 0")
    totals = Totals(*trained_words.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count("*"), F.count_if(F.col("trained") == 1),
        F.count_if(F.col("trained") == 2)).first())
    pieces = fit_pieces(trained_words.where(F.col("word") != F.lit(END)), read_vocabulary(path),
                        rounds)
    words = stage(spark, _scored(counted, pieces, totals), "word-scores")
    held = words.orderBy(F.desc("seen"), "word").limit(HELD_WORDS)
    looked = stage(spark, _lookup(texts, held), "text-sums")
    others = looked.where("word is not null").select("row", "word", "n").join(words, "word").select(
        "row", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("boolean").alias("held_out"),
        "n", F.when(F.col("trained") > 0, F.col("n")).otherwise(0).alias("n_known"),
        (F.log10(F.col("trained") + 0.1) * F.col("n")).alias("base"),
        (F.col("log") * F.col("n")).alias("score"))
    each = math.log10(totals.tokens + 0.1 * (totals.distinct + 1))
    return looked.where("word is null").drop("word").unionByName(others).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base"),
        F.sum("score").alias("score")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
        (F.col("base") - F.col("n_tokens") * F.lit(each)).alias("base_score"), "score")
