"""Packing tokenised documents into sequences of a fixed length.

Pieces are dealt to groups of bounded size and packed there by best-fit decreasing. A lower bound
from dual-feasible functions tells for each group whether fewer sequences could ever do. Groups that
miss it give back their emptiest sequences; those pieces are exchanged between groups and packed
again, until every group meets its bound or a round saves nothing.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.session import stage

SEQUENCE = 4096
SEPARATOR = 1
GROUP_PIECES = 50_000
KNOWN_WORDS = 400_000
SIGNS = b"!#$%&*+,-./:;<=>?@^_`|~()[]{}"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """The ids of words, as little-endian 32-bit bytes, with many words remembered.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those
    of its words in a row. It also parts letters and digits from the signs that follow them. A text that
    holds a special token is encoded as a whole. Texts and words are UTF-8.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {b"": b""}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items()
                        if token.endswith("</w>")]] = True

    def _encode_together(self, words: list[str]) -> bool:
        """Encodes words of letters as one text; false if they can't be told apart in its ids."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return False
        start, data = 0, ids.tobytes()
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word.encode()] = data[start:end]
            start = end
        return True

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(SIGNS)
            parts[word] = (stem, word[len(stem):]) if stem[-1:].isalnum() else (word, b"")
        unseen = [part.decode() for part in {part for pair in parts.values() for part in pair}
                  .difference(self.known)]
        letters = [part for part in unseen if part.isalpha()]
        if letters and self._encode_together(letters):
            unseen = [part for part in unseen if not part.isalpha()]
        for part, found in zip(unseen, self.tokenizer.encode_batch_fast(
                unseen, add_special_tokens=False)):
            self.known[part.encode()] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, signs) in parts.items():
            self.known[word] = self.known[stem] + self.known[signs]

    def _encode_whole(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False  # so that special tokens get ids of their own
        try:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        finally:
            self.tokenizer.encode_special_tokens = True

    def encode(self, text: bytes) -> bytes:
        if any(token in text for token in self.special):
            return self._encode_whole(text.decode())
        if len(self.known) > KNOWN_WORDS:  # the words learnt first are the common ones
            self.known = dict(itertools.islice(self.known.items(), KNOWN_WORDS // 4))
        words = text.lower().split()
        new = set(words).difference(self.known)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """One instance for all tasks that a Python worker runs."""
    return WordTokens(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Documents as pieces of at most ``sequence`` ids, the separator included.

    Only documents that exceed a sequence are cut. ``ids_crc32`` is the checksum of a piece's ids
    as little-endian 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokens.encode(text.as_py() or b"") + np.array([SEPARATOR], "<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of every item: longest first, each into the fullest bin that has room.

    Open bins are kept by the room they have left, and one integer holds a bit for every room that
    some bin has, so that the best fit is its lowest bit at or above the length.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        left = room - length
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins, from a family of dual-feasible functions.

    For a threshold t, items longer than capacity - t count as a whole bin, those shorter than t as
    nothing, the others by length. Items that fit into one bin never count for more than 1, so the
    sum is a bound for every t.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number = np.append(counts[::-1].cumsum()[::-1], 0)
    total = np.append((counts * np.arange(capacity + 1))[::-1].cumsum()[::-1], 0)
    t = np.arange(capacity // 2 + 1)
    long = capacity - t + 1
    bounds = number[long] * capacity + total[t] - total[long]
    return int(-(-bounds.max() // capacity))


def _pack(pieces: DataFrame, groups: int, round_no: int, capacity: int, last: bool) -> DataFrame:
    """Packs every group; ``settled`` is false for what a group gives back."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False,
                                  ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, lengths)
        settled = np.ones(len(used), bool)
        if not last:
            # One sequence per group is rounding; a gap to the bound is worth the loosest half too.
            gap = len(used) - least_bins(lengths, capacity)
            loose = np.argsort(used, kind="stable")[:min(len(used), 1 + 8 * gap)]
            settled[loose[used[loose] < capacity]] = False
        group["sequence_id"] = (round_no << 56) + (int(group["group"].iloc[0]) << 24) + bins
        group["offset"] = offsets
        group["settled"] = settled[bins]
        return group.drop(columns="group")

    spread = F.pmod(F.xxhash64(F.lit(round_no), "doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", spread).groupBy("group").applyInPandas(
        pack, f"{PIECES}, sequence_id long, offset long, settled boolean")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Places every piece: adds sequence_id and offset (its place there, without gaps).

    ``pieces`` should be a stored table, as it is read again in every round.
    """
    placed, rest, round_no = [], pieces, 0
    before = None
    while True:
        left = rest.count()
        groups = -(-left // GROUP_PIECES)
        last = groups <= 1 or left == before
        packed = stage(pieces.sparkSession, _pack(rest, max(groups, 1), round_no, capacity, last),
                       f"packed-{round_no}")
        placed.append(packed.where("settled").drop("settled"))
        if last:
            break
        rest = packed.where("not settled").select(*pieces.columns)
        before, round_no = left, round_no + 1
    result = placed[0]
    for part in placed[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   sequence: int = SEQUENCE) -> DataFrame:
    """Packs all documents into as few sequences as it can.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names.

    Returns per piece doc_id, piece (from 0), start (ids of its document before it), length,
    ids_crc32, sequence_id, offset. A null or empty text is one piece that holds the separator.
    Repeated rows are packed one by one. An empty table gives an empty result; other columns are
    ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stage(docs.sparkSession, tokenised_pieces(docs, path, sequence), "pieces"),
                       sequence)
