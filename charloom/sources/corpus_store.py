"""A corpus stored with the byte offsets of its documents, for repeated chunk reads.

Each file holds consecutive documents of one or both splits. A sparse index beside them
has one row for each file and split, with the bytes of the split's joined text
that the file covers. A reader of chunks looks up the files that the chunks touch, and
opens no others. Offsets are computed once, when the store is written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.functions.text import n_bytes
from charloom.operators.chunks import CHUNK_BYTES, document_offsets, read_chunks
from charloom.sources.storage import write_table

#: Text bytes of one file, about.
FILE_BYTES = 64 << 20


def write_corpus_store(docs: DataFrame, path: str, n_docs: int | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Store `split, doc_id, text` at `path`, replacing an earlier store there."""
    total = docs.agg(F.sum(n_bytes(F.col("text")))).first()[0] or 0
    placed = docs.select("split", "doc_id", "text").join(document_offsets(docs, n_docs).drop("split"), "doc_id")
    files = placed.repartitionByRange(max(1, -(-total // file_bytes)), "split", "doc_id").sortWithinPartitions("split", "doc_id")
    write_table(files, f"{path}/documents")
    stored = docs.sparkSession.read.parquet(f"{path}/documents")
    end = F.col("byte_offset") + F.col("n_bytes")
    index = stored.where("n_bytes > 0").groupBy("split", F.col("_metadata.file_path").alias("file")).agg(
        F.min("byte_offset").alias("begin"), F.max(end).alias("end"))
    write_table(index, f"{path}/index")


def touched_files(spark: SparkSession, path: str, requests: DataFrame, length: int = CHUNK_BYTES) -> list[str]:
    """The files that hold some byte of the requested chunks (`split, byte_start`).

    The index has one row for each file, so it is searched in every task; tasks
    only report file numbers."""
    index = spark.read.parquet(f"{path}/index").orderBy("split", "begin").toArrow()
    split, begin, end = (index.column(c).to_numpy() for c in ("split", "begin", "end"))

    def run(batches):
        used = np.zeros(len(begin), bool)
        for batch in batches:
            of, start = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("split", "byte_start"))
            for name in np.unique(of):
                own = np.flatnonzero(split == name)
                first = np.searchsorted(end[own], start[of == name], side="right")
                last = np.searchsorted(begin[own], start[of == name] + length, side="left")
                marks = np.bincount(first, minlength=len(own) + 1) - np.bincount(np.maximum(first, last), minlength=len(own) + 1)
                used[own[np.cumsum(marks)[:-1] > 0]] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used))], ["file"])

    found = requests.select("split", "byte_start").mapInArrow(run, "file long").distinct().collect()
    return sorted({index.column("file")[r.file].as_py() for r in found})


def read_stored_chunks(spark: SparkSession, path: str, requests: DataFrame, length: int = CHUNK_BYTES) -> DataFrame:
    """(split, chunk_id, byte_start) requests -> the same with `raw`, as `read_chunks`
    gives them, from the files of a store that they touch."""
    files = touched_files(spark, path, requests, length)
    stored = spark.read.parquet(f"{path}/documents")
    docs = spark.read.schema(stored.schema).parquet(*files) if files else stored.limit(0)
    return read_chunks(docs, docs.select("split", "doc_id", "byte_offset", "n_bytes"), requests, length)


def split_bytes(spark: SparkSession, path: str) -> DataFrame:
    """split, size: the bytes of each split's joined text, from the index alone."""
    return spark.read.parquet(f"{path}/index").groupBy("split").agg(F.max("end").alias("size"))
