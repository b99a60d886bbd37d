"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found exactly, without measuring all distances. A part's
codebook keeps, for each dimension, its entries' coordinates in order, and for each
place in that order a 64-bit mask of the entries before it. The entries within a
radius of a coordinate lie between two places; their mask is the difference of the
two places' masks. ANDed over the dimensions, the masks leave the entries of a small
box. If the nearest of them lies within the radius, no entry outside the box is as
near. Otherwise the radius doubles.

Codebooks are refined by k-means. Tasks only send sums per entry, so what the
driver sees doesn't grow with the table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.vectors import matrix, usable_vectors
from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table

PARTS = 16
#: Entries of a codebook; a mask has one bit for each.
ENTRIES = 64
ROUNDS = 2
#: Whole numbers for each unit of a component.
SCALE = 256
#: Whole numbers are kept within this size, so that sums of squares fit in 64 bits.
LARGEST = 1 << 26
#: Copies of each label's total, over which the rows of a frequent label are spread.
LABEL_SALTS = 32


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors), -LARGEST, LARGEST).astype(np.int64)


class Codebook:
    """At most 64 entries of one part, searched through sorted coordinates and entry masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, order, axis=1)
        self.before = np.zeros((len(order), len(entries) + 1), np.uint64)
        np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=1, out=self.before[:, 1:])
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        gaps = np.where(apart > 0, apart, np.iinfo(np.int64).max).min(axis=1)
        self.radius = max(1, int(np.sqrt(np.median(gaps)))) if len(entries) > 1 else 1

    def within(self, points: np.ndarray, radius: int) -> np.ndarray:
        """For each point, the mask of the entries that differ by at most `radius` in every dimension."""
        left = np.full(len(points), ~np.uint64(0))
        for line, before, x in zip(self.coordinates, self.before, points.T):
            left &= before[np.searchsorted(line, x + radius, "right")] ^ before[np.searchsorted(line, x - radius, "left")]
        return left

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (ties to the lower index) and its squared distance."""
        entry, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        open_, radius = np.arange(len(points)), self.radius
        while len(open_):
            masks = self.within(points[open_], radius).astype("<u8")
            row, found = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            apart = ((points[open_[row]] - self.entries[found]) ** 2).sum(axis=1)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            least = np.full(len(open_), np.iinfo(np.int64).max)
            if len(first):
                least[row[first]] = np.minimum.reduceat(apart, first)
            hit = np.flatnonzero((apart == least[row]) & (apart <= radius * radius))
            hit = hit[np.diff(row[hit], prepend=-1) > 0]
            done = open_[row[hit]]
            entry[done], error[done] = found[hit], apart[hit]
            open_ = open_[least > radius * radius]
            radius *= 2
        return entry, error


def _assign(column: pa.Array, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers by (vector, part, position), and each part's entry and error."""
    size = sum(b.entries.shape[1] for b in books)
    parts = whole_numbers(matrix(column, size)).reshape(-1, len(books), size // len(books))
    found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refine(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """One round of k-means: every used entry becomes the floor of its points' mean."""
    shape = len(books), len(books[0].entries), books[0].entries.shape[1]

    def sums(batches):
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            parts, entry, _ = _assign(batch.column(0), books)
            for p in range(shape[0]):
                np.add.at(total[p], entry[:, p], parts[:, p])
                count[p] += np.bincount(entry[:, p], minlength=shape[1])
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count.ravel()[used]), pa.array(list(total.reshape(-1, shape[2])[used]), pa.list_(pa.int64()))],
            ["entry", "n", "total"])

    partial = vectors.select("embedding").mapInArrow(sums, "entry long, n long, total array<long>")
    added = partial.groupBy("entry").agg(F.sum("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(shape[2])]))
    entries = np.stack([b.entries for b in books]).reshape(-1, shape[2])
    for entry, n, total in added.collect():
        entries[entry] = np.array(total) // n
    return [Codebook(e) for e in entries.reshape(shape)]


def fit_codebooks(vectors: DataFrame, size: int, parts: int = PARTS, rounds: int = ROUNDS) -> list[Codebook]:
    """A codebook for each of `parts` equal parts of the vectors (`vec_id, embedding`, all of length `size`).

    They start as the parts of the 64 vectors with the smallest ids (of all, if there are fewer)."""
    if size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    first = vectors.orderBy("vec_id", "embedding").select("embedding").limit(ENTRIES).toArrow()
    start = whole_numbers(matrix(first.column(0).combine_chunks(), size)).reshape(-1, parts, size // parts)
    books = [Codebook(start[:, p]) for p in range(parts)]
    for _ in range(rounds):
        books = _refine(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """`vec_id, label, code, error`: two hex digits for each part, and the squared distance to what they stand for."""
    def run(batches):
        for batch in batches:
            _, entry, error = _assign(batch.column(2), books)
            digits = entry.astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            codes = [digits[i:i + width] for i in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error.sum(axis=1))],
                ["vec_id", "label", "code", "error"])

    rows = vectors.select("vec_id", "label", "embedding")
    return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, "
                                f"label {rows.schema['label'].dataType.simpleString()}, code string, error long")


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add `label_error`, the error of all rows with an equal label (null is a label too).

    Each label's total is repeated under several salts, so that a label with a large
    share of the rows isn't joined in one task."""
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_SALTS))
    totals = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    salted = totals.withColumn("of_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LABEL_SALTS - 1).cast("long"))))
    return encoded.join(salted, F.col("label").eqNullSafe(F.col("of_label")) & (salt == F.col("of_salt"))).select(
        *encoded.columns, "label_error")


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """`embeddings` as codes of 16 digits pairs: `vec_id, code, error, label_error, codebooks_sha256`.

    Components are counted in 256ths, rounded down. Rows whose vector is null, holds
    a null or non-finite component or differs in length are left out; repeated rows
    are coded each. No usable row gives no rows."""
    vectors, size = usable_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    if not size:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = fit_codebooks(vectors, size)
    path = new_scratch_dir(spark, "vector-codes")
    encode_vectors(vectors, books).write.parquet(path)
    numbers = ",".join(str(x) for book in books for x in book.entries.ravel())
    return with_label_error(spark.read.parquet(path)).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
