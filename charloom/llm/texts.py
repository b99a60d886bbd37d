"""Arrow-batched work on text columns: bounded slices, words and their hashes.

Words are found on the UTF-8 bytes, so no Python string is made per word. A
word's 64-bit hash is a polynomial of its bytes, finished by a mixing step;
equal words have equal hashes everywhere, on every executor.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes that one step of a task works on; a longer text is a step of its own.
SLICE_BYTES = 1 << 21
#: The same for work that may take some fifty times the texts' memory.
MAP_BYTES = 1 << 19
HASH_BLOCK = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_BYTES = np.arange(256)
#: Letters, digits and every byte of a non-ASCII character.
ALNUM = ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 65) & (_BYTES < 91)) | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES > 127)
#: Everything but the space and the ASCII controls from tab to carriage return.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES < 14)))
_FOLD = np.where((_BYTES >= 65) & (_BYTES < 91), _BYTES + 32, _BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over all 64 bits, in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(2)
def _byte_values(fold: bool) -> np.ndarray:
    return mix((_FOLD if fold else _BYTES).astype(np.uint64) + np.uint64(0x1234567))


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the multiplier and of its inverse, modulo 2**64."""
    def run(base):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return run(MULTIPLIER), run(INVERSE)


class Words:
    """The words of some texts in order: `hash`, `row` (the text's index), and
    `start`, `end` as byte offsets into `data`."""

    def __init__(self, texts: pa.Array, is_word: np.ndarray, fold: bool):
        self.n_rows = len(texts)
        self.data, offsets = text_bytes(texts)
        inside = is_word[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[offsets] = True
        before = np.empty(len(inside), bool)
        after = np.empty(len(inside), bool)
        if len(inside):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
        self.start = np.flatnonzero(inside & (~before | first[:-1]))
        self.end = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        self.hash = self._hashes(_byte_values(fold))

    def _hashes(self, values: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        a = 0
        while a < len(out):
            base = self.start[a]
            b = max(a + 1, int(np.searchsorted(self.end, base + HASH_BLOCK, side="right")))
            size = int(self.end[b - 1] - base)
            power, inverse = _powers(max(HASH_BLOCK, 1 << (size - 1).bit_length()))
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[base:base + size]] * power[:size], out=total[1:])
            s, e = self.start[a:b] - base, self.end[a:b] - base
            out[a:b] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
            a = b
        return mix(out)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.row, minlength=self.n_rows).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and each text's offset (one more at the end); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def ngrams(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of k neighbours of `hashes`, by doubling spans."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    joined, at, piece, span = None, 0, hashes, 1
    while k:
        if k & 1:
            part = piece[at:at + n]
            joined = part.copy() if joined is None else mix(joined * np.uint64(MULTIPLIER) + part)
            at += span
        k >>= 1
        if k:
            piece = mix(piece[:-span] * np.uint64(INVERSE) + piece[span:])
            span *= 2
    return joined


def winnow(grams: np.ndarray, row_first: np.ndarray, row_last: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash in each window of `width` neighbouring grams
    of one text, ties included. row_first and row_last give the text in which each
    gram begins and ends."""
    n = len(grams) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = grams[:n].copy()
    for j in range(1, width):
        np.minimum(least, grams[j:j + n], out=least)
    whole = row_first[:n] == row_last[width - 1:width - 1 + n]
    chosen = np.zeros(len(grams), bool)
    for j in range(width):
        chosen[j:j + n] |= (grams[j:j + n] == least) & whole
    return np.flatnonzero(chosen)


class HashTable:
    """A sorted array of hashes; a small bitmap turns most strangers away before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes.astype(np.uint64))
        bits = max(10, min(26, int(len(self.keys) * 16).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys >> self.shift] = True

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """Indices of `hashes` that are in the table."""
        maybe = np.flatnonzero(self.seen[hashes >> self.shift])
        if not len(maybe) or not len(self.keys):
            return maybe[:0]
        at = np.searchsorted(self.keys, hashes[maybe])
        return maybe[self.keys[np.minimum(at, len(self.keys) - 1)] == hashes[maybe]]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece stay under `limit` bytes, single rows apart."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
        yield batch.slice(a, b - a)
        a = b


def release_memory() -> None:
    """Give freed memory back to the system, since the process lives on for other tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(result):
    """The result of a step, once the memory that the step has freed went back to the system."""
    release_memory()
    return result


def map_texts(docs: DataFrame, results: str, work: Callable[[pa.Array], list], keep: list[str] | None = None,
              text: str = "text") -> DataFrame:
    """Add result columns that `work` computes from slices of a text column.

    `results` is a schema string; `work` gets the texts and returns one array
    for each of its fields. `keep` names the columns of docs to keep (all by
    default); one that has a result's name gives way to the result."""
    fields = T.StructType.fromDDL(results).fields
    names = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    # A text that is kept is sent to Python once.
    inside = text in kept and isinstance(docs.schema[text].dataType, T.StringType)
    source = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"),
                         *[] if inside else [F.col(f"`{text}`").cast("string").alias("text")])
    schema = T.StructType([source.schema["kept"], *fields])

    def run(batches):
        release_memory()  # what other tasks of this process have left
        for batch in batches:
            if inside:
                batch = pa.RecordBatch.from_arrays([batch.column(0), batch.column(0).field(1 + kept.index(text))], ["kept", "text"])
            for piece in slices(batch, 1, MAP_BYTES):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in work(piece.column(1))]
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns], ["kept", *[f.name for f in fields]])
        release_memory()

    return source.mapInArrow(run, schema).select(*[F.col(f"kept.`{c}`") for c in kept], *[f.name for f in fields])

