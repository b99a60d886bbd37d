"""Benchmark decontamination: find passages of test items inside documents.

Every run of WINDOW words of an item is looked for in every document; an item
with fewer words is one run. Documents and items are fingerprinted by
winnowing: of every WINDOW - GRAM + 1 neighbouring GRAM-word hashes the
smallest is kept, so a shared run of WINDOW words always shares a kept hash.
Where a document's fingerprint meets an item's, the hit is extended to the
whole runs around it. Runs shorter than WINDOW have a window of one hash: each
of their word sequences is a fingerprint.

The items are the query set. They are broadcast in blocks of at most
`block_windows` runs, and each block is one more step over the documents in
the same job, so the number of items is not limited and documents are never
shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.texts import ALNUM, HashTable, Words, map_texts, ngrams, winnow
from charloom.sources.tables import read_table

WINDOW, GRAM = 10, 5
#: Item runs broadcast at once: about 50 MB.
BLOCK_WINDOWS = 2_000_000


def _runs_of_items(texts: pa.Array) -> list:
    """Per item the length of its runs, the runs' hashes and its winnowed fingerprints."""
    words = Words(texts, ALNUM, fold=True)
    ends = np.cumsum(words.counts())
    length, runs, marks = [], [], []
    for a, b in zip(np.concatenate([[0], ends[:-1]]) if len(ends) else [], ends):
        n = min(WINDOW, int(b - a))
        own = words.hash[a:b]
        length.append(n)
        runs.append(np.unique(ngrams(own, n)).view(np.int64) if n else [])
        if n == WINDOW:
            grams = ngrams(own, GRAM)
            same = np.zeros(len(grams), np.int64)
            marks.append(np.unique(grams[winnow(grams, same, same, WINDOW - GRAM + 1)]).view(np.int64))
        else:
            marks.append([])
    longs = pa.list_(pa.int64())
    return [pa.array(length, pa.int32()), pa.array(runs, longs), pa.array(marks, longs)]


class Items:
    """One block of items: runs by length, their owners, and the fingerprints of full runs."""

    def __init__(self, rows):
        self.ids = [r["item_id"] for r in rows]
        self.marks = HashTable(np.array([m for r in rows for m in r["marks"]], np.int64).view(np.uint64))
        self.runs: dict[int, tuple] = {}
        for n in sorted({r["length"] for r in rows} - {0}):
            own = [(i, r["runs"]) for i, r in enumerate(rows) if r["length"] == n]
            hashes = np.concatenate([np.array(x, np.int64) for _, x in own]).view(np.uint64)
            owner = np.repeat([i for i, _ in own], [len(x) for _, x in own])
            order = np.argsort(hashes, kind="stable")
            self.runs[n] = (HashTable(hashes), hashes[order], owner[order])

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every run found."""
        found = []
        for n, (table, hashes, owner) in self.runs.items():
            grams = ngrams(words.hash, n)
            at = np.arange(len(grams))
            if n == WINDOW:
                marks = ngrams(words.hash, GRAM)
                chosen = winnow(marks, words.row[:len(marks)], words.row[GRAM - 1:], WINDOW - GRAM + 1)
                seeds = chosen[self.marks.among(marks[chosen])]
                at = np.unique((seeds[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
                at = at[(at >= 0) & (at < len(grams))]
            at = at[table.among(grams[at])]
            at = at[words.row[at] == words.row[at + n - 1]]
            low, high = (np.searchsorted(hashes, grams[at], side=s) for s in ("left", "right"))
            times = high - low
            pick = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]).astype(np.int64)[:len(low)], times) + np.arange(times.sum())
            found.append((np.repeat(at, times), np.full(len(pick), n), owner[pick]))
        if not found:
            return (np.empty(0, np.int64),) * 3
        return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def _scan(shared):
    def work(texts: pa.Array) -> list:
        items = shared.value
        words = Words(texts, ALNUM, fold=True)
        counts = words.counts()
        begin = np.concatenate([[0], np.cumsum(counts)])
        at, length, item = items.hits(words)
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        covered = np.cumsum(change[:-1]) > 0
        # A range ends with its text, even if the next text begins with a hit.
        edge = np.zeros(len(covered) + 1, bool)
        edge[begin] = True
        before, after = np.roll(covered, 1), np.roll(covered, -1)
        first = np.flatnonzero(covered & (~before | edge[:-1]))
        last = np.flatnonzero(covered & (~after | edge[1:]))
        ranges = [[] for _ in range(len(texts))]
        for r, a, b in zip(words.row[first].tolist(), first.tolist(), last.tolist()):
            ranges[r].append({"first": a - int(begin[r]), "last": b - int(begin[r])})
        ids = [set() for _ in range(len(texts))]
        for r, i in set(zip(words.row[at].tolist(), item.tolist())):
            ids[r].add(items.ids[i])
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return [pa.array(counts), pa.array(ranges, pa.list_(span)), pa.array([sorted(x) for x in ids], pa.list_(pa.string()))]

    return work


RESULT = "n_words long, hits array<struct<first:long,last:long>>, items array<string>"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                            block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Each document with `n_words`, `hits` (ranges of hit words, from 0, both
    ends included; ranges may touch or overlap when there are several blocks of
    items) and `items` (sorted ids, as strings, of the items found).

    A null or empty text has no words and no hits; items without words or
    without an id match nothing; repeated rows are judged row by row. An input
    column named like a result is replaced."""
    spark = docs.sparkSession
    source = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    runs = map_texts(source, "length int, runs array<long>, marks array<long>", _runs_of_items, ["item_id"]).where("length > 0")
    total = runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    blocks = max(1, -(-total // block_windows))
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "hits", "items")]
    out = docs
    for i in range(blocks):
        rows = runs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()  # about block_windows runs
        carried = list(keep)
        if i:
            out = out.withColumnsRenamed({"hits": "_hits", "items": "_items"})
            carried += ["_hits", "_items"]
        if i < blocks - 1 and "text" not in keep:
            carried.append("text")
        out = map_texts(out, RESULT, _scan(spark.sparkContext.broadcast(Items(rows))), carried)
        if i:
            out = (out.withColumn("hits", F.concat("_hits", "hits"))
                   .withColumn("items", F.array_sort(F.array_union("_items", "items")))
                   .drop("_hits", "_items"))
    return out.select(*[f"`{c}`" for c in keep], "n_words", "hits", "items")


def hit_words(hits) -> F.Column:
    """How many words the ranges cover, each counted once."""
    ordered = F.array_sort(hits)
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("upto"))

    def step(done, r):
        fresh = F.greatest(r["first"], done["upto"] + 1)
        return F.struct((done["n"] + F.greatest(F.lit(0).cast("long"), r["last"] - fresh + 1)).alias("n"),
                        F.greatest(done["upto"], r["last"]).alias("upto"))

    return F.aggregate(ordered, start, step, lambda done: done["n"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: its words, those inside passages of `benchmark`
    items, and the items that occur in it."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    n_hit = hit_words(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
