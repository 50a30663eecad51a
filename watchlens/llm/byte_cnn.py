"""Language identification by a convolutional network over bytes.

A text's bytes are cut into windows of a fixed length. Filters of several widths slide over the
embedded bytes, each filter's highest response is kept, and a softmax layer turns these into
language probabilities. A document's log probability is the mean over all its windows, weighted by
their length, so that whole texts count. The network is small and is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TRAINING_ROWS = 6_000
WINDOW = 256
OVERLAP = 3
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 6
BATCH_WINDOWS = 1024
TRAINING_BATCH = 128
TRAINING_STEPS = 2_250  # wanted; small samples are seen at most MOST_PASSES times, large ones LEAST_PASSES
LEAST_PASSES, MOST_PASSES = 3, 12


class ByteNetwork(NamedTuple):
    """Languages, byte vectors, filters by width (width * EMBEDDING x FILTERS), and the last layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: tuple[np.ndarray, ...]
    output: np.ndarray  # one row per filter, then the bias


def _windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, padded with zeros, and the number of bytes in each."""
    step = WINDOW - OVERLAP
    n = max(1, -(-(len(text) - OVERLAP) // step))
    padded = np.frombuffer(text.ljust((n - 1) * step + WINDOW, b"\0"), np.uint8)
    starts = np.arange(n) * step
    view = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step][:n]
    return view, np.clip(len(text) - starts, 1, WINDOW)


def _patches(embedded: np.ndarray, width: int) -> np.ndarray:
    n, length, size = embedded.shape
    flat = embedded.reshape(n, length * size)
    return np.lib.stride_tricks.sliding_window_view(flat, width * size, axis=1)[:, ::size]


def _responses(embedded: np.ndarray, filters: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
    for width, weights in zip(WIDTHS, filters):
        patches = _patches(embedded, width)
        n, places, size = patches.shape
        yield (patches.reshape(n * places, size) @ weights).reshape(n, places, -1)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def window_logs(windows: np.ndarray, network: ByteNetwork) -> np.ndarray:
    """Log probability of every language for every window."""
    logs = []
    for at in range(0, len(windows), BATCH_WINDOWS):
        embedded = network.vectors[windows[at:at + BATCH_WINDOWS]]
        pooled = np.concatenate([r.max(axis=1) for r in _responses(embedded, network.filters)], axis=1)
        logs.append(_log_softmax(np.maximum(pooled, 0) @ network.output[:-1] + network.output[-1]))
    return np.concatenate(logs)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str],
                  seed: int = 5) -> ByteNetwork:
    """Fits the network by Adam on labelled windows."""
    batches = max(1, len(windows) // TRAINING_BATCH)
    rng = np.random.default_rng(seed)
    sizes = [(256, EMBEDDING), *((w * EMBEDDING, FILTERS) for w in WIDTHS),
             (len(WIDTHS) * FILTERS + 1, len(languages))]
    weights = [rng.normal(0, 0.5 if i == 0 else 0.3, size).astype(np.float32)
               for i, size in enumerate(sizes)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(min(max(TRAINING_STEPS // batches, LEAST_PASSES), MOST_PASSES)):
        for rows in np.array_split(rng.permutation(len(windows)), batches):
            vectors, *filters, output = weights
            batch, n = windows[rows], len(rows)
            embedded = vectors[batch]
            places, pooled = [], []
            for response in _responses(embedded, tuple(filters)):
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = np.exp(_log_softmax(hidden @ output[:-1] + output[-1]))
            error[np.arange(n), labels[rows]] -= 1
            error /= n
            slopes = [np.zeros_like(w) for w in weights]
            slopes[-1][:-1], slopes[-1][-1] = hidden.T @ error, error.sum(axis=0)
            back = np.split((error @ output[:-1].T) * (hidden > 0), len(WIDTHS), axis=1)
            for i, width in enumerate(WIDTHS):
                offsets = places[i][:, :, None] + np.arange(width)
                chosen = batch[np.arange(n)[:, None, None], offsets]
                patches = vectors[chosen].reshape(n, FILTERS, -1)
                slopes[1 + i][:] = np.einsum("nfp,nf->pf", patches, back[i])
                into = np.einsum("nf,pf->nfp", back[i], filters[i]).reshape(-1, EMBEDDING)
                np.add.at(slopes[0], chosen.reshape(-1), into)
            step += 1
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, weights[0], tuple(weights[1:-1]), weights[-1])


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Trains on at most ``rows`` labelled documents, chosen by a hash.

    ``docs`` has doc_id, text and lang and holds training documents only. The network learns from all
    windows of the chosen documents. Without a labelled text there is no network.
    """
    known = docs.where("lang is not null and text rlike '\\\\p{L}'").select(
        "text", "lang", F.xxhash64("doc_id", "text").alias("place"))
    last = known.select("place").orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    if last is None:
        return None
    windows, spoken = [], []
    for row in known.where(F.col("place") <= last).limit(rows).toLocalIterator():
        windows.append(_windows(row["text"].lower().encode())[0])
        spoken += [row["lang"]] * len(windows[-1])
    languages, labels = np.unique(spoken, return_inverse=True)
    return train_network(np.concatenate(windows), labels, languages.tolist())


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The likeliest language of every document: doc_id, lang_pred, score (its probability).

    A text that is null or has no letter gets ``und`` and score 0, as do all without a network.
    Repeated rows get the same answer, an empty table gives an empty result, and other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            n = batch.num_rows
            languages, scores = [UNKNOWN] * n, np.zeros(n)
            held: list[tuple[int, np.ndarray, np.ndarray]] = []

            def settle() -> None:
                logs = window_logs(np.concatenate([w for _, w, _ in held]), network)
                ends = np.cumsum([len(w) for _, w, _ in held])
                for (i, _, sizes), part in zip(held, np.split(logs, ends[:-1])):
                    mean = _log_softmax((sizes @ part / sizes.sum())[None])[0]
                    languages[i] = network.languages[int(mean.argmax())]
                    scores[i] = min(1.0, float(np.exp(mean.max())))
                held.clear()

            waiting = 0
            for i, (text, letters) in enumerate(zip(batch.column("text"),
                                                    batch.column("letters").to_pylist())):
                if network is None or not letters:
                    continue
                held.append((i, *_windows(text.as_py().lower().encode())))
                waiting += len(held[-1][1])
                if waiting >= BATCH_WINDOWS:
                    settle()
                    waiting = 0
            if held:
                settle()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
                       ).mapInArrow(identify, "doc_id long, lang_pred string, score double")
