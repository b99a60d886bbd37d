"""Nearest neighbours by inner product, found by counting collisions of projections.

A block of vectors is indexed by sorted arrays of its projections on random
directions. A query opens a window around its own projection in those arrays where
it lies farthest out, since these tell near vectors from others best. Windows widen
step by step, and each step only counts what they gain. When enough vectors have
collided with the query in a given share of the arrays, all that have are measured.

Vectors are indexed by classes of similar length, each lifted by one more dimension
to the length of its longest vector, so that the largest inner product is the
smallest distance. Small classes are measured whole.

Queries are sent to all tasks in groups of bounded size; every group meets every
vector in one pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.llm.vectors import matrix, usable_vectors
from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table

#: Vectors of one index.
BLOCK_ROWS = 16_384
#: Queries sent to the tasks at once.
GROUP_QUERIES = 16_384
#: Directions of an index, and those that a query uses.
DIRECTIONS, USED_DIRECTIONS = 256, 48
#: Half-widths of the windows, in standard deviations of a vector's projection.
WIDTHS = (0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0)
#: Share of the used arrays in which a vector has to collide.
COLLISION_SHARE = 0.4
#: Windows widen until this share of the vectors has collided often enough.
MEASURED_SHARE = 0.06
#: Classes of at most this many vectors are measured whole.
SMALL_CLASS = 256
#: Vectors of one class differ in length by at most about this factor.
LENGTH_STEP = 1.25


class ProjectionIndex:
    """Distinct vectors with sorted projections on random directions, the same on every executor."""

    def __init__(self, vectors: np.ndarray):
        self.n, size = vectors.shape
        self.length = np.sqrt((vectors ** 2).sum(axis=1).max())
        rng = np.random.default_rng(7)
        turns = [np.linalg.qr(rng.standard_normal((size + 1, size + 1)))[0] for _ in range(-(-DIRECTIONS // (size + 1)))]
        self.directions = np.hstack(turns)[:, :DIRECTIONS] * np.sqrt(size + 1)
        lift = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        projected = (np.column_stack([vectors, lift]) / self.length @ self.directions).astype(np.float32).T
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.places = np.take_along_axis(projected, self.order, axis=1)

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query (of length above 0) the vectors that collide with it often enough."""
        scaled = queries / np.sqrt((queries ** 2).sum(axis=1))[:, None]
        at = (scaled @ self.directions[:-1]).astype(np.float32)
        used = np.argsort(-np.abs(at), axis=1)[:, :USED_DIRECTIONS]
        from_, to = self._windows(at, used)
        enough = min(self.n, 1 + int(MEASURED_SHARE * self.n))
        least = int(np.ceil(COLLISION_SHARE * used.shape[1]))
        for lines, low, high in zip(used, from_, to):
            hits = np.bincount(self._between(lines, low[:, 0], high[:, 0]), minlength=self.n)
            step = 0
            while np.count_nonzero(hits >= least) < enough:
                step += 1
                if step == len(WIDTHS):
                    # Nothing is left out: without enough collisions all vectors are measured.
                    hits[:] = least
                    break
                gained = np.concatenate([self._between(lines, low[:, step], low[:, step - 1]),
                                         self._between(lines, high[:, step - 1], high[:, step])])
                hits += np.bincount(gained, minlength=self.n)
            yield np.flatnonzero(hits >= least)

    def _windows(self, at: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each query's window, by used direction and width."""
        shape = (*used.shape, len(WIDTHS))
        low, high = np.empty(shape, np.int32), np.empty(shape, np.int32)
        widths = np.array(WIDTHS, np.float32)
        for j, places in enumerate(self.places):
            query, slot = np.nonzero(used == j)
            centre = at[query, j][:, None]
            low[query, slot] = np.searchsorted(places, centre - widths, "left")
            high[query, slot] = np.searchsorted(places, centre + widths, "right")
        return low, high

    def _between(self, lines: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.concatenate([self.order[j, a:b] for j, a, b in zip(lines.tolist(), low.tolist(), high.tolist())])


class Block:
    """Some vectors and their ids, searched for the k nearest of each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        self.vectors, group = np.unique(vectors, axis=0, return_inverse=True)
        # Copies of a vector tie, so that only the smallest ids of each can be among the k nearest (and the query's own).
        pairs = np.unique(np.column_stack([group.ravel(), ids]), axis=0)
        first = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
        kept = pairs[np.arange(len(pairs)) - first[pairs[:, 0]] <= k]
        self.ids = kept[:, 1]
        self.begin = np.searchsorted(kept[:, 0], np.arange(len(self.vectors) + 1))
        classes = np.round(np.log(np.sqrt((self.vectors ** 2).sum(axis=1))) / np.log(LENGTH_STEP))
        self.classes = [np.flatnonzero(classes == c) for c in np.unique(classes)]

    def search(self, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of each query's nearest vectors, nearest first, ties to the smaller id."""
        small = [c for c in self.classes if len(c) <= SMALL_CLASS]
        small = np.concatenate(small) if small else np.empty(0, np.int64)
        large = [c for c in self.classes if len(c) > SMALL_CLASS]
        found = zip(*[ProjectionIndex(self.vectors[c]).candidates(queries) for c in large]) if large else [()] * len(ids)
        for own, query, near in zip(ids, queries, found):
            rows = np.concatenate([small, *[c[n] for c, n in zip(large, near)]])
            # Summed row by row, so that equal vectors have equal scores wherever they stand.
            score = (self.vectors[rows] * query).sum(axis=1)
            if len(rows) > self.k:
                best = score >= np.partition(score, -self.k - 1)[-self.k - 1]
                rows, score = rows[best], score[best]
            copies = self.begin[rows + 1] - self.begin[rows]
            places = np.arange(copies.sum()) + np.repeat(self.begin[rows] - np.cumsum(copies) + copies, copies)
            yield nearest(self.ids[places], np.repeat(score, copies), own, self.k)


def nearest(ids: np.ndarray, score: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    other = ids != own
    ids, score = ids[other], score[other]
    best = np.lexsort((ids, -score))[:k]
    return ids[best], score[best]


def _blocks(batches: Iterator[pa.RecordBatch], size: int, k: int) -> Iterator[Block]:
    def block():
        return Block(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), k)

    held, rows = [], 0
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1), size)
        while len(ids):
            room = BLOCK_ROWS - rows
            held.append((ids[:room], vectors[:room]))
            rows += len(held[-1][0])
            ids, vectors = ids[room:], vectors[room:]
            if rows == BLOCK_ROWS:
                yield block()
                held, rows = [], 0
    if rows:
        yield block()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, size: int, k: int = 20) -> DataFrame:
    """`query_id, rank, vec_id, score`: the k nearest found of each query, by the largest inner product.

    Both tables have `vec_id, embedding` with usable vectors of length `size`. Vectors of
    length 0 take no part, nor does a vector with the query's own id. Repeated rows count
    once; of queries with one id, that with the smallest vector counts. Ties go to the
    smaller id, and fewer than k other vectors are returned all."""
    spark = vectors.sparkSession
    nonzero = F.exists("embedding", lambda x: x != 0)
    # As many partitions as run at once, however large the table: each task sends k rows for a query.
    rows = vectors.where(nonzero).select("vec_id", "embedding").repartition(2 * spark.sparkContext.defaultParallelism, "vec_id")
    asked = queries.where(nonzero).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    folder = new_scratch_dir(spark, "neighbours")
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    groups = -(-asked.count() // GROUP_QUERIES)

    def search(sent):
        def run(batches):
            ids, points = sent.value
            best = [(ids[:0], points[:0, 0])] * len(ids)
            for block in _blocks(batches, size, k):
                for q, (found, score) in enumerate(block.search(ids, points)):
                    best[q] = nearest(np.concatenate([best[q][0], found]), np.concatenate([best[q][1], score]), ids[q], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(b[0]) for b in best])), pa.array(np.concatenate([b[0] for b in best])),
                 pa.array(np.concatenate([b[1] for b in best]))], ["query_id", "vec_id", "score"])
        return run

    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        if part.num_rows:
            sent = spark.sparkContext.broadcast((part.column(0).to_numpy(), matrix(part.column(1).combine_chunks(), size)))
            rows.mapInArrow(search(sent), "query_id long, vec_id long, score double").write.parquet(f"{folder}/found/group={group}")
            sent.destroy()
    if not groups:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = spark.read.parquet(f"{folder}/found").select("query_id", "vec_id", "score").distinct()
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest `embeddings` of each row whose id is divisible by `every`, among all other rows."""
    vectors, size = usable_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0), size, k)
