"""Binary files of token ids, in ascending document order.

In each segment of some million ids, ids are replaced by their rank in the
segment's frequency order, so that common ones are small. Each rank takes one to
four bytes; a control byte holds the byte counts of four ranks, two bits each, and
all control bytes stand before the data. A reader looks the counts up in a table
of 256 rows and gathers all ranks of a segment at once.

A folder holds one `part-NNNNN.ids` file per task and the table `files`. A file is
a row of segments, all numbers little-endian:

    uint32 documents, ids, distinct ids, data bytes
    int64 doc_id (NO_ID for null), then uint32 id count, of each document
    uint32 distinct ids in rank order
    control bytes, data bytes
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.llm.pieces import worker_encoder
from charloom.llm.texts import slices
from charloom.session import new_scratch_dir
from charloom.sources.plain_files import new_file, open_stream
from charloom.sources.tables import read_table

NO_ID = -(1 << 63)
#: A segment ends with the text that takes it to so many ids.
SEGMENT_IDS = 2_000_000
#: Bytes of each of four ranks, by control byte.
COUNTS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.astype(np.uint8).tobytes(), raw[np.arange(4) < size[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    size = COUNTS[np.frombuffer(control, np.uint8)].ravel()[:n]
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    at = np.cumsum(size) - size
    out = raw[at].astype(np.uint32)
    for j in (1, 2, 3):
        more = np.flatnonzero(size > j)
        out[more] |= raw[at[more] + j].astype(np.uint32) << np.uint32(8 * j)
    return out


def _segment(names: list, sizes: list, ids: list, end_id: int) -> tuple[list[bytes], int]:
    sizes = np.concatenate(sizes)
    ids = np.insert(np.concatenate(ids), np.cumsum(sizes), end_id)
    times = np.bincount(ids)
    order = np.flatnonzero(times)
    order = order[np.argsort(-times[order], kind="stable")]
    rank = np.empty(len(times), np.uint32)
    rank[order] = np.arange(len(order))
    control, data = encode_ranks(rank[ids])
    return [struct.pack("<IIII", len(sizes), len(ids), len(order), len(data)), np.concatenate(names).astype("<i8").tobytes(),
            (sizes + 1).astype("<u4").tobytes(), order.astype("<u4").tobytes(), control, data], len(ids)


def _write(folder: str, tokenizer_file: str, end_id: int):
    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId()
        pieces = (p for b in batches for p in slices(b, 1))
        piece = next(pieces, None)
        if piece is None:
            return
        encode, name = worker_encoder(tokenizer_file), f"part-{number:05d}.ids"
        names, sizes, ids, documents, total = [], [], [], 0, 0
        with new_file(f"{folder}/{name}") as out:
            while piece is not None:
                own, n = encode(piece.column(1))
                names.append(np.asarray(piece.column(0).fill_null(NO_ID)))
                sizes.append(n)
                ids.append(own)
                documents += len(n)
                piece = next(pieces, None)
                if piece is None or sum(map(len, ids)) >= SEGMENT_IDS:
                    parts, n_ids = _segment(names, sizes, ids, end_id)
                    for part in parts:
                        out.write(part)
                    names, sizes, ids, total = [], [], [], total + n_ids
        yield pa.RecordBatch.from_pydict({"file": [name], "number": [number], "documents": [documents], "ids": [total]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode whole texts and write them below `folder`, with `end_id` after each.

    Returns one row per file: `file, number, documents, ids`. Files and their
    documents ascend by doc_id, null first; equal ids are ordered by a hash of
    their texts. A null or empty text has only the end id. Other columns are
    ignored. An empty table gives no files."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = [F.col("doc_id"), F.xxhash64("text")]
    files = docs.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        _write(folder, tokenizer_file, end_id), "file string, number long, documents long, ids long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _read(folder: str):
    def run(batches):
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_stream(f"{folder}/{file}") as source:
                    while head := source.read(16):
                        documents, n, distinct, size = struct.unpack("<IIII", head)
                        ids = np.frombuffer(source.read(8 * documents), "<i8")
                        sizes = np.frombuffer(source.read(4 * documents), "<u4").astype(np.int64)
                        order = np.frombuffer(source.read(4 * distinct), "<u4")
                        control = source.read(-(-n // 4))
                        values = order[decode_ranks(control, source.read(size), n)].astype("<u4")
                        ends = np.append(0, np.cumsum(sizes))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, mask=ids == NO_ID), pa.array(start + ends[:-1]), pa.array(sizes),
                             pa.Array.from_buffers(pa.binary(), documents, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(values)])],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start += n

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id, start, n_tokens, ids` of each document in the files: `ids` are
    little-endian uint32, `start` counts the ids of all documents before it."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 2,
                          out_dir: str | None = None) -> DataFrame:
    """Write `documents` as token files and describe each document as read back."""
    import os

    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out_dir = out_dir or new_scratch_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), out_dir, tokenizer_file, end_id)
    return read_token_files(spark, out_dir).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
