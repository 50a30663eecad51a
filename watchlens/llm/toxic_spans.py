"""Toxic spans from a linear-chain conditional random field.

Labels exist for documents, not for tokens. Token labels are therefore derived: within toxic
documents, the words and word stems that occur there far more often than chance allows are marked. The
field learns from these labelled tokens how strongly each word and each neighbour speaks for a
toxic span. Forward and backward recursion over every whole document give each token's marginal
probability; their sum and maximum make the document's score, and the tokens at or above one half
are its offending spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+")
MOSTLY = 0.7  # share of a marked word's documents that are toxic
EVIDENCE = 25.0  # twice the log-likelihood ratio that a marked word needs
TRAINING_ROWS = 6_000
DOUBT = 0.2  # lower marginals don't add up, however long a text is
WINDOW = 64
STEM = 5
CHUNK = 500_000
CLEAN = -4.0  # log weight of the toxic state where nothing could be learnt


class TokenField(NamedTuple):
    """Weights of the two-state chain and of the document score."""

    words: dict[str, int]
    weights: np.ndarray  # per word for the toxic state; index 0 is every other word
    moves: np.ndarray  # log weights from state to state
    document: np.ndarray  # bias, log expected toxic tokens, highest marginal


def _tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def _stem(word: str) -> str:
    return f"{word[:STEM]}*" if len(word) >= STEM else word


def _ids(tokens: list[str], words: dict[str, int]) -> np.ndarray:
    """The mark of every token or of its stem; 0 for the others."""
    known = {word: words.get(word) or words.get(_stem(word), 0) for word in set(tokens)}
    return np.fromiter(map(known.__getitem__, tokens), np.int32, len(tokens))


def marked_words(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words and stems found in toxic documents beyond chance, and mostly in these."""
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic):
        distinct = set(_tokens(text))
        distinct |= set(map(_stem, distinct))
        seen.update(distinct)
        if label:
            bad.update(distinct)
    rate = min(max(toxic.mean(), 1e-6), 1 - 1e-6) if len(toxic) else 0.5
    found = []
    for word, k in bad.items():
        n = seen[word]
        share = k / n
        evidence = 2 * (k * np.log(share / rate)
                        + ((n - k) * np.log((1 - share) / (1 - rate)) if n > k else 0))
        if share >= MOSTLY and share > rate and evidence >= EVIDENCE:
            found.append(word)
    return sorted(found)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def chain_marginals(emit: np.ndarray, moves: np.ndarray, lengths: np.ndarray,
                    repeats: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of the toxic state at every place, by forward and backward recursion.

    ``emit`` has one column per sequence, the longest first, and holds the toxic state's log weight
    over the other's. ``repeats``, how often each sequence occurs, also asks for the expected number of
    moves between states.
    """
    steps, n = emit.shape
    step = np.exp(moves)
    weight = np.exp(emit)
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    forward = np.zeros((steps, n))
    forward[0] = weight[0] / (1 + weight[0])
    for t in range(1, steps):
        a = active[t]
        toxic = forward[t - 1, :a]
        up = (toxic * step[1, 1] + (1 - toxic) * step[0, 1]) * weight[t, :a]
        forward[t, :a] = up / (up + toxic * step[1, 0] + (1 - toxic) * step[0, 0])
    back = np.full((steps, n), 0.5)  # share of the toxic state in what follows
    for t in range(steps - 2, -1, -1):
        a = active[t + 1]
        after = back[t + 1, :a] * weight[t + 1, :a]
        other = 1 - back[t + 1, :a]
        up = step[1, 1] * after + step[1, 0] * other
        back[t, :a] = up / (up + step[0, 1] * after + step[0, 0] * other)
    joint = forward * back
    marginal = joint / (joint + (1 - forward) * (1 - back))
    if repeats is None:
        return marginal, None
    inside = np.arange(1, steps)[:, None] < lengths
    of = np.stack([1 - forward[:-1], forward[:-1]])
    to = np.stack([1 - back[1:], back[1:] * weight[1:]])
    both = of[:, None] * step[:, :, None, None] * to[None]
    return marginal, (both / both.sum(axis=(0, 1)) * inside * repeats).sum(axis=(2, 3))


def _document_features(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    inside = np.where(np.arange(len(marginals))[:, None] < lengths, marginals, 0)
    inside[inside < DOUBT] = 0
    return np.stack([np.ones(len(lengths)), np.log1p(inside.sum(axis=0)), inside.max(axis=0)])


def _labelled_parts(ids: list[np.ndarray], toxic: np.ndarray) -> Counter:
    """Every document in parts of WINDOW tokens, as (marks, labels), and how often each part occurs.

    Most parts hold no marked word and are equal, so whole texts cost little more than the parts that do.
    """
    return Counter((part.tobytes(), ((part > 0) & bool(label)).tobytes())
                   for doc, label in zip(ids, toxic) for at in range(0, len(doc), WINDOW)
                   for part in [doc[at:at + WINDOW]])


def _fit_chain(parts: Counter, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent on the likelihood of the labelled tokens, with a small quadratic penalty."""
    sequences = [np.frombuffer(marks, np.int32) for marks, _ in parts]
    labels = [np.frombuffer(label, bool) for _, label in parts]
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    repeats = np.array(list(parts.values()), float)[order]
    ids = np.zeros((lengths[0], len(order)), np.int64)
    wanted = np.zeros(ids.shape)
    for column, i in enumerate(order):
        ids[:lengths[column], column], wanted[:lengths[column], column] = sequences[i], labels[i]
    inside = np.arange(lengths[0])[:, None] < lengths
    times = np.where(inside, repeats, 0)
    state = wanted.astype(np.int64)
    moved = np.zeros((2, 2))
    np.add.at(moved, (state[:-1], state[1:]), times[1:])
    count = np.maximum(np.bincount(ids[inside], times[inside], words + 1), 1)
    weights, moves = np.zeros(words + 1), np.zeros((2, 2))
    for _ in range(150):
        marginal, expected = chain_marginals(weights[ids], moves, lengths, repeats)
        slope = np.bincount(ids[inside], ((wanted - marginal) * times)[inside], words + 1)
        weights = np.clip(weights + 4 * slope / count - 0.002 * weights, -12, 12)
        moves = np.clip(moves + (moved - expected) / max(times.sum(), 1) * 4 - 0.002 * moves, -6, 6)
    return weights, moves


def _fit_document(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(len(features))
    for _ in range(30):
        p = 1 / (1 + np.exp(-weights @ features))
        curve = (features * (p * (1 - p))) @ features.T + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features @ (toxic - p) - 0.1 * weights)
    return weights


def fit_field(texts: list[str], toxic: np.ndarray) -> TokenField:
    """Learns the field from labelled documents.

    Without any labelled words, the field marks no word and takes every document for clean.
    """
    words = {word: i + 1 for i, word in enumerate(marked_words(texts, toxic))}
    ids = [_ids(_tokens(text), words) for text in texts]
    parts = _labelled_parts(ids, toxic)
    if not parts:
        return TokenField({}, np.full(1, CLEAN), np.zeros((2, 2)), np.array([CLEAN, 0, 0]))
    weights, moves = _fit_chain(parts, len(words))
    field = TokenField(words, weights, moves, np.zeros(3))
    features = np.concatenate([f for _, f, _ in _inferred(ids, field)], axis=1)
    order = np.concatenate([part for part, _, _ in _inferred(ids, field)])
    return field._replace(document=_fit_document(features, toxic[order].astype(float)))


def _inferred(ids: list[np.ndarray], field: TokenField
              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, their features and marginals, a bounded number of tokens at a time."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    order = np.argsort(-lengths, kind="stable")
    while len(order):
        longest = max(int(lengths[order[0]]), 1)
        part, order = np.split(order, [max(1, CHUNK // longest)])
        emit = np.full((longest, len(part)), field.weights[0])
        for column, i in enumerate(part):
            emit[:lengths[i], column] = field.weights[ids[i]]
        marginals, _ = chain_marginals(emit, field.moves, lengths[part])
        yield part, _document_features(marginals, lengths[part]), marginals


def token_places(text: str) -> list[tuple[int, int]]:
    """Start and end of every token in the text as it was written; a few letters get longer in lower case."""
    lowered = text.lower()
    places = [match.span() for match in TOKEN.finditer(lowered)]
    if len(lowered) == len(text):
        return places
    ends = list(accumulate(len(char.lower()) for char in text))
    return [(bisect_right(ends, start), bisect_left(ends, end) + 1) for start, end in places]


def learn_field(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TokenField:
    """Fits the field on at most ``rows`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has doc_id and toxic, for training documents only. Null texts and labels are left
    out. Only the chosen texts leave the table.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("y"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(rows)
    sample = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), "doc_id").limit(rows).select("text", "y").toPandas()
    return fit_field(sample["text"].tolist(), sample["y"].to_numpy())


def toxicity(docs: DataFrame, field: TokenField) -> Column:
    """The column (score, spans) of the documents' texts."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("score double, spans array<struct<start int, end int>>")
    def score(texts: pa.Array) -> pa.Array:
        field = shared.value
        ids = [_ids(_tokens(text.as_py()), field.words) for text in texts]
        scores, spans = np.zeros(len(ids)), [[] for _ in ids]
        for part, features, marginals in _inferred(ids, field):
            scores[part] = 1 / (1 + np.exp(-field.document @ features))
            for column in np.nonzero((marginals >= 0.5).any(axis=0))[0]:
                i = part[column]
                bad = marginals[:len(ids[i]), column] >= 0.5
                if bad.any():
                    found = token_places(texts[int(i)].as_py())
                    spans[i] = [{"start": start, "end": end} for (start, end), hit in zip(found, bad) if hit]
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, pa.list_(span))],
                                          ["score", "spans"])

    return score("text")


def score_toxicity(docs: DataFrame, field: TokenField) -> DataFrame:
    """Every document's toxicity and offending spans.

    Returns doc_id, score (0 to 1), spans (start and end of each offending word, in characters of
    the text). A null text is empty; empty texts get the score of a document without toxic words.
    Repeated rows are scored alike, an empty table gives an empty result, and other columns are
    ignored.
    """
    return docs.select("doc_id", toxicity(docs, field).alias("found")).select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, field: TokenField, most: float = 0.5) -> DataFrame:
    """The documents whose score is below ``most``, all columns unchanged."""
    return docs.where(toxicity(docs, field)["score"] < most)
