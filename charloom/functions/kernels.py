"""Vectorised kernels that run inside Arrow tasks (mapInArrow).

Spark partitions and shuffles the work; these functions only turn one Arrow
record batch into arrays with NumPy, without a Python loop per character.
They are pure functions of their inputs so that any task can run them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Text bytes that a task decodes at once. Decoding takes some 60 bytes of
# working memory for each of them.
SLICE_BYTES = 1 << 20

# Work is cut into slices of about this many code points, so that window
# arrays built from one slice stay a few tens of megabytes.
SLICE_CHARS = 1 << 21


def string_buffers(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes, per-row byte offsets (n+1) and a null mask of a string array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_string(arr.type) or pa.types.is_large_binary(arr.type):
        off_type = np.int64
    else:
        off_type = np.int32
    n = len(arr)
    bufs = arr.buffers()
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, bool)
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset: arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    data = data[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return data, offsets, nulls


def text_slices(batches: Iterable[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of some record batches in order, in batches of at most `limit`
    bytes of text each; a longer text comes alone.

    Spark limits a batch by its rows, so that the memory of a task would
    otherwise grow with the length of the texts."""
    for batch in batches:
        _, offsets, _ = string_buffers(batch.column(text_col))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def utf8_code_points(data: np.ndarray, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 bytes to code points.

    Returns the code points (uint32) and per-row offsets into them (n+1)."""
    if len(data) == 0:
        return np.zeros(0, np.uint32), np.zeros(len(byte_offsets), np.int64)
    lead = (data & 0xC0) != 0x80
    pos = np.flatnonzero(lead)
    b = data.astype(np.uint32)
    pad = np.concatenate([b, np.zeros(3, np.uint32)])
    b0 = b[pos]
    b1 = pad[pos + 1] & 0x3F
    b2 = pad[pos + 2] & 0x3F
    b3 = pad[pos + 3] & 0x3F
    cp = np.where(
        b0 < 0x80, b0,
        np.where(b0 < 0xE0, ((b0 & 0x1F) << 6) | b1,
                 np.where(b0 < 0xF0, ((b0 & 0x0F) << 12) | (b1 << 6) | b2,
                          ((b0 & 0x07) << 18) | (b1 << 12) | (b2 << 6) | b3))).astype(np.uint32)
    csum = np.concatenate([[0], np.cumsum(lead, dtype=np.int64)])
    return cp, csum[byte_offsets]


def text_code_points(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points, per-row char offsets and null mask of a string column."""
    data, boff, nulls = string_buffers(arr)
    cps, coff = utf8_code_points(data, boff)
    return cps, coff, nulls


def lookup_ids(vocab_cps: np.ndarray, cps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of code points under a sorted vocabulary, and a known mask."""
    if len(vocab_cps) == 0:
        return np.zeros(len(cps), np.int32), np.zeros(len(cps), bool)
    idx = np.searchsorted(vocab_cps, cps)
    idx_c = np.minimum(idx, len(vocab_cps) - 1)
    known = vocab_cps[idx_c] == cps
    return idx_c.astype(np.int32), known


def window_layout(lengths: np.ndarray, block: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tiled windows of each sequence: starts 0, stride, ... up to L-block-1.

    Returns (row index of each window, start within its row, windows per row)."""
    lengths = lengths.astype(np.int64)
    nwin = np.where(lengths > block, (lengths - block - 1) // stride + 1, 0)
    total = int(nwin.sum())
    row = np.repeat(np.arange(len(lengths), dtype=np.int64), nwin)
    first = np.cumsum(nwin) - nwin
    widx = np.arange(total, dtype=np.int64) - np.repeat(first, nwin)
    return row, widx * stride, nwin


def gather_windows(ids: np.ndarray, gstart: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """x and y matrices (n, block) of windows starting at global positions."""
    idx = gstart[:, None] + np.arange(block, dtype=np.int64)[None, :]
    return ids[idx], ids[idx + 1]


def list_array(flat: np.ndarray, width: int, n: int, value_type=pa.int32()) -> pa.Array:
    """A list array of n fixed-width rows from a flat NumPy array."""
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(flat.ravel(), type=value_type))


def ragged_list_array(flat: np.ndarray, offsets: np.ndarray, value_type=pa.int32(), nulls=None) -> pa.Array:
    """A list array from flat values and (n+1) offsets; rows in nulls become null."""
    off = pa.array(offsets.astype(np.int32))
    arr = pa.ListArray.from_arrays(off, pa.array(flat, type=value_type))
    if nulls is not None and nulls.any():
        arr = pa.ListArray.from_arrays(off, pa.array(flat, type=value_type), mask=pa.array(nulls))
    return arr


def row_slices(char_offsets: np.ndarray, limit: int = SLICE_CHARS):
    """Split rows into consecutive ranges holding about `limit` code points each."""
    n = len(char_offsets) - 1
    start = 0
    while start < n:
        base = char_offsets[start]
        end = int(np.searchsorted(char_offsets, base + limit, side="right")) - 1
        end = max(end, start + 1)
        end = min(end, n)
        yield start, end
        start = end


_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def key_uniform(seed: int, tag: int, *keys: np.ndarray) -> np.ndarray:
    """Vectorised uniform doubles on [0, 1) from a seeded hash of integer keys.

    Depends only on the keys, never on batch or partition layout."""
    with np.errstate(over="ignore"):
        h = _splitmix(np.full(np.broadcast(*keys).shape if keys else (), np.uint64(seed) * np.uint64(1000003)
                              + np.uint64(tag), dtype=np.uint64))
        for k in keys:
            h = _splitmix(h ^ np.asarray(k).astype(np.int64).view(np.uint64))
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
