"""Token sequences: next-token windows, batches, byte offsets and chunks.

A window of length T at start s of a sequence of ids is the input
x = ids[s .. s+T-1] and the target y = ids[s+1 .. s+T]. Tiled windows start at
0, stride, 2*stride, ... up to L-T-1, so a sequence needs L > T ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charloom.functions import kernels
from charloom.functions.random import DEFAULT_SEED, uniform_int
from charloom.operators.ordering import ordered_prefix
from charloom.operators.vocab import Vocabulary

BLOCK_SIZE = 128
BATCH_SIZE = 32


def _encoded(batch: pa.RecordBatch, text_col: str, vocab_cps: np.ndarray, on_unknown: str = "error"):
    cps, coff, nulls = kernels.text_code_points(batch.column(text_col))
    ids, known = kernels.lookup_ids(vocab_cps, cps)
    if not known.all():
        if on_unknown == "error":
            bad = int(cps[int(np.argmin(known))])
            raise ValueError(f"character {chr(bad)!r} (U+{bad:04X}) is not in the vocabulary")
        keep = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])
        coff = keep[coff]
        ids = ids[known]
    return ids, coff


def _windows_task(vocab_cps, text_col, keys, block, stride):
    def run(batches):
        for batch in kernels.text_slices(batches, text_col):
            ids, coff = _encoded(batch, text_col, vocab_cps)
            key_arrays = [batch.column(k) for k in keys]
            for lo, hi in kernels.row_slices(coff):
                lens = coff[lo + 1: hi + 1] - coff[lo: hi]
                row, start, _ = kernels.window_layout(lens, block, stride)
                if len(row) == 0:
                    continue
                g = coff[lo: hi][row] + start
                x, y = kernels.gather_windows(ids, g, block)
                take = pa.array(row + lo)
                cols = [a.take(take) for a in key_arrays]
                cols += [pa.array(start.astype(np.int32)),
                         kernels.list_array(x, block, len(row)), kernels.list_array(y, block, len(row))]
                yield pa.RecordBatch.from_arrays(cols, keys + ["start", "x", "y"])
    return run


def next_token_windows(docs: DataFrame, vocab: Vocabulary, block: int = BLOCK_SIZE,
                       stride: int | None = None, keys: list[str] | None = None,
                       text_col: str = "text") -> DataFrame:
    """One row per tiled window: keys..., start, x, y.

    Encoding and slicing happen in one Arrow task per partition; large
    documents are cut into slices so no task holds more than a few million
    ids at once."""
    stride = stride or block
    keys = keys if keys is not None else [c for c in docs.columns if c != text_col]
    src = docs.select(*keys, text_col)
    schema = T.StructType([src.schema[k] for k in keys] + [
        T.StructField("start", T.IntegerType()),
        T.StructField("x", T.ArrayType(T.IntegerType())),
        T.StructField("y", T.ArrayType(T.IntegerType()))])
    return src.mapInArrow(_windows_task(vocab.code_points, text_col, keys, block, stride), schema)


def _window_stats_task(vocab_cps, text_col, keys, block, stride):
    def run(batches):
        for batch in kernels.text_slices(batches, text_col):
            ids, coff = _encoded(batch, text_col, vocab_cps)
            cs = np.concatenate([[0], np.cumsum(ids, dtype=np.int64)])
            lens = np.diff(coff)
            row, start, nwin = kernels.window_layout(lens, block, stride)
            g = coff[:-1][row] + start
            sx = cs[g + block] - cs[g]
            sy = cs[g + block + 1] - cs[g + 1]
            n = len(lens)
            sum_x = np.bincount(row, weights=sx, minlength=n) if len(row) else np.zeros(n)
            sum_y = np.bincount(row, weights=sy, minlength=n) if len(row) else np.zeros(n)
            cols = [batch.column(k) for k in keys] + [
                pa.array(nwin.astype(np.int64)), pa.array(np.rint(sum_x).astype(np.int64)),
                pa.array(np.rint(sum_y).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(cols, keys + ["n_windows", "sum_x", "sum_y"])
    return run


def window_totals(docs: DataFrame, vocab: Vocabulary, block: int = BLOCK_SIZE, stride: int | None = None,
                  keys: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Per document: number of tiled windows and the sums of all ids in their
    x and in their y, computed from prefix sums without building windows."""
    stride = stride or block
    keys = keys if keys is not None else [c for c in docs.columns if c != text_col]
    src = docs.select(*keys, text_col)
    schema = T.StructType([src.schema[k] for k in keys] + [
        T.StructField("n_windows", T.LongType()), T.StructField("sum_x", T.LongType()),
        T.StructField("sum_y", T.LongType())])
    return src.mapInArrow(_window_stats_task(vocab.code_points, text_col, keys, block, stride), schema)


def n_windows_expr(length: Column, block: int, stride: int) -> Column:
    """Number of tiled windows of a sequence of `length` ids."""
    return F.when(length > F.lit(block), F.floor((length - F.lit(block + 1)) / F.lit(stride)) + 1).otherwise(0)


def window_slices(ids: Column, start: Column, block: int) -> tuple[Column, Column]:
    """x and y of the window at `start` (0-based) of an id array, as JVM expressions."""
    return F.slice(ids, start + 1, block), F.slice(ids, start + 2, block)


def first_window_ranks(lengths: DataFrame, block: int = BLOCK_SIZE, stride: int | None = None,
                       n_rows: int | None = None, split_col: str = "split", key: str = "doc_id",
                       length_col: str = "n_ids") -> DataFrame:
    """Per document: `first_rank`, the rank within its split of its first tiled
    window when windows are ordered by (key, start). Reads only keys and
    lengths; the running sum is exact and bucketed (`ordered_prefix`)."""
    stride = stride or block
    per_doc = lengths.select(split_col, key, n_windows_expr(F.col(length_col), block, stride).alias("nw"))
    ranked = ordered_prefix(per_doc, key, ["nw"], partition=split_col, n_rows=n_rows)
    return ranked.select(key, F.col("prefix_nw").alias("first_rank"))


def window_rank(first_rank: Column, start: Column, stride: int) -> Column:
    """Rank of a tiled window from its document's first rank and its start."""
    return (first_rank + F.floor(start / F.lit(stride))).cast("bigint")


def assemble_batches(windows: DataFrame, batch_size: int = BATCH_SIZE, split_col: str = "split",
                     rank_col: str = "rank") -> DataFrame:
    """Stack ranked windows into batches per split: window r goes to batch
    floor(r / B) at slot r mod B. One row per batch: split, batch_id,
    n_windows, x, y (lists of the windows' lists in slot order).

    One hash aggregation keyed by (split, batch_id); each group holds at most
    B windows, so no group grows with the data."""
    b = F.lit(batch_size)
    slotted = windows.select(split_col, F.floor(F.col(rank_col) / b).cast("bigint").alias("batch_id"),
                             F.struct(F.pmod(F.col(rank_col), b).cast("int").alias("slot"),
                                      F.col("x").alias("x"), F.col("y").alias("y")).alias("w"))
    grouped = slotted.groupBy(split_col, "batch_id").agg(F.array_sort(F.collect_list("w")).alias("ws"))
    return grouped.select(split_col, "batch_id", F.size("ws").cast("int").alias("n_windows"),
                          F.transform("ws", lambda e: e["x"]).alias("x"),
                          F.transform("ws", lambda e: e["y"]).alias("y"))
