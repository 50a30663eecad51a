"""Short codes for vectors by product quantisation.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in the
codebook of its position. Codebooks are learnt by k-means over whole numbers.

Comparing every part with every entry is most of the work, and neighbours share most of its outcome. So the
parts of a few thousand vectors are sorted along a Hilbert curve and cut into flat blocks of near ones, each
with the smallest box that holds them and their sum. In every round the distances from a box to the
entries tell which entries can be nearest to anything inside. Only this shortlist is compared with the single
parts; where one entry is left, the block's sum is all that is needed. The sorted blocks are stored once and
read in each round. Only sums per entry are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.llm.vectors import components, finite_vectors, scaled_floors
from watchlens.session import stage, staging

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26
FLAT = 32  # parts in a block


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order in which a Hilbert curve visits points, whose coordinates are whole numbers.

    Coordinates are rounded to what fits 62 bits together, and those beyond the 62nd are ignored. The
    curve's place comes from undoing its turns and mirrorings from the top bit down, then a Gray code.
    """
    points = points[:, :62].astype(np.int64)
    bits = max(1, min(12, 62 // max(1, points.shape[1])))
    points -= points.min(0, initial=LARGEST)
    spare = max(0, int(points.max(initial=0)).bit_length() - bits)
    axes = list((points >> spare).T)
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(points), np.int64)
    for level in range(1, bits):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | ((axis ^ turned) >> level) & 1
    return np.argsort(place, kind="stable")


def flat_blocks(points: np.ndarray) -> dict[str, np.ndarray]:
    """Points in Hilbert order, cut into blocks with their boxes and sums.

    ``order`` tells where each point was. The last block is filled up with copies of its last point, which
    count nowhere.
    """
    order = hilbert_order(points)
    padded = np.append(order, np.repeat(order[-1:], -len(order) % FLAT))
    blocks = points[padded].reshape(-1, FLAT, points.shape[1])
    sums = blocks.sum(1, dtype=np.int64)
    sums[-1] -= (len(padded) - len(order)) * points[order[-1]].astype(np.int64)
    return {"order": order.astype(np.int32), "blocks": blocks, "low": blocks.min(1), "high": blocks.max(1),
            "sums": sums}


def nearest_entries(blocks: np.ndarray, low: np.ndarray, high: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to every point of every block, the first of equals, and which blocks have only one.

    An entry is shortlisted unless even the nearest corner of the box is farther from it than the
    farthest corner is from another entry.
    """
    low, high = low[:, None].astype(np.int64), high[:, None].astype(np.int64)
    nearest = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(entries - low), np.abs(high - entries)) ** 2).sum(2)
    listed = nearest <= farthest.min(1)[:, None]
    lengths = listed.sum(1)
    found = np.empty(blocks.shape[:2], np.int64)
    for length in np.unique(lengths):
        chosen = np.flatnonzero(lengths == length)
        shortlist = np.nonzero(listed[chosen])[1].reshape(-1, length)
        if length == 1:
            found[chosen] = shortlist
            continue
        squares = np.zeros((len(chosen), blocks.shape[1], length), np.int64)
        for axis in range(blocks.shape[2]):
            squares += (blocks[chosen, :, axis, None] - entries[shortlist, axis][:, None]) ** 2
        found[chosen] = np.take_along_axis(shortlist, squares.argmin(2), 1)
    return found, lengths == 1


def entry_sums(found: np.ndarray, whole: np.ndarray, blocks: np.ndarray, sums: np.ndarray, points: int,
               entries: int) -> np.ndarray:
    """Number and componentwise sum of the points nearest to each entry."""
    total = np.zeros((entries, 1 + blocks.shape[2]), np.int64)
    total[:, 0] = np.bincount(found.ravel()[:points], minlength=entries)
    np.add.at(total[:, 1:], found[whole, 0], sums[whole])
    places = np.flatnonzero(np.repeat(~whole, FLAT))
    places = places[places < points]
    single, near = blocks.reshape(-1, blocks.shape[2])[places], found.ravel()[places]
    for axis in range(blocks.shape[2]):  # doubles hold these sums exactly
        total[:, 1 + axis] += np.bincount(near, single[:, axis], entries).astype(np.int64)
    return total


PACKED = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("order", pa.binary()),
                    ("blocks", pa.binary()), ("low", pa.binary()), ("high", pa.binary()), ("sums", pa.binary())])


def _packed(kept: DataFrame, length: int, parts: int) -> DataFrame:
    """A few thousand vectors per row, the flat blocks of all their parts one after the other."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = scaled_floors(components(batch.column("embedding"), length), SCALE, LARGEST)
                cut = [flat_blocks(part) for part in np.split(whole, parts, axis=1)]
                yield pa.RecordBatch.from_pylist([{
                    "ids": batch.column("vec_id").to_pylist(), "labels": batch.column("label").to_pylist()}
                    | {name: b"".join(c[name].tobytes() for c in cut) for name in cut[0]}], schema=PACKED)

    return kept.mapInArrow(pack, "ids array<long>, labels array<long>, order binary, blocks binary, "
                                 "low binary, high binary, sums binary")


def _unpacked(row: dict, parts: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """order, blocks, low, high and sums of every part of the vectors in a row."""
    order = np.frombuffer(row["order"], np.int32).reshape(parts, -1)
    shapes = {"blocks": (FLAT, width), "low": (width,), "high": (width,)}
    held = [np.frombuffer(row[name], np.int32).reshape(parts, -1, *shape) for name, shape in shapes.items()]
    return zip(order, *held, np.frombuffer(row["sums"], np.int64).reshape(parts, -1, width))


def _learnt(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for part, (order, blocks, low, high, sums) in enumerate(_unpacked(row, parts, width)):
                    found, whole = nearest_entries(blocks, low, high, books[part])
                    total[part] += entry_sums(found, whole, blocks, sums, len(order), entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["at", "value"])

    total = np.zeros(parts * entries * (1 + width), np.int64)
    for at, value in packed.drop("ids", "labels").mapInArrow(count, "at long, value long").groupBy("at").agg(
            F.sum("value")).collect():
        total[at] = value
    total = total.reshape(parts, entries, 1 + width)
    counts = total[:, :, :1]
    return np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)


def _coded(packed: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code and squared error of every vector."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.empty((len(row["ids"]), parts), np.uint8)
                errors = np.zeros(len(codes), np.int64)
                for part, (order, blocks, low, high, _) in enumerate(_unpacked(row, parts, width)):
                    found = nearest_entries(blocks, low, high, books[part])[0].ravel()[:len(order)]
                    points = blocks.reshape(-1, width)[:len(order)]
                    codes[order, part] = found
                    errors[order] += ((points - books[part][found]) ** 2).sum(1)
                digits, size = codes.tobytes().hex(), 2 * parts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()),
                     pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
                     pa.array(errors)], ["vec_id", "label", "code", "error"])

    return packed.mapInArrow(encode, "vec_id long, label long, code string, error long")


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                   length: int | None = None) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that turn them back into vectors.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; other columns are ignored.
    Components become floor(256 * x), within 2**26 on both sides. A codebook starts as the parts of the vectors
    with the smallest vec_ids; each round moves every entry that is the nearest of some part to the floor
    of their mean. ``entries`` is 256 at most.

    The result has vec_id, label, code (two hexadecimal digits per part) and error (squared, over all
    parts). Left out are vectors that are null, hold a null or non-finite component, or have another length
    than ``length`` (by default that of the smallest vec_id), and all if it is no multiple of ``parts``.
    Repeated rows count as often as they occur; a null vec_id comes last. An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    kept, length = finite_vectors(vectors, length)
    if not length or length % parts:
        kept, length = kept.limit(0), parts
    kept = kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       "embedding")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    whole = scaled_floors(np.array([r["embedding"] for r in first], np.float64).reshape(len(first), length),
                          SCALE, LARGEST)
    books = whole.reshape(len(first), parts, length // parts).transpose(1, 0, 2).astype(np.int64)
    if not first:
        return spark.createDataFrame([], "vec_id long, label long, code string, error long"), books
    with staging(spark) as keep:
        packed = keep(_packed(kept, length, parts), "flat-blocks")
        for _ in range(rounds):
            books = _learnt(packed, books)
        return stage(spark, _coded(packed, books), "vector-codes"), books


def decode_vectors(codes: list[str], books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, one per row, in the scale of the originals."""
    numbers = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, len(books))
    return np.concatenate([book[numbers[:, i]] for i, book in enumerate(books)], axis=1) / SCALE
