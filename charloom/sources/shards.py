"""Landing folders of text shards, kept as a folder log table.

A folder log (path, modification_time, length, content) may hold several rows
per path when a file was rewritten; the folder holds the latest, so every
reader first keeps the row with the greatest modification_time per path. That is
found from paths and times alone: contents that a rewrite has replaced are dropped
where they are read and never shuffled.

Shards are xz-compressed UTF-8 text. xz is not splittable and one shard is one
document, so decompression runs per file inside an Arrow task; only files
chosen by a listing or a sample reach that task.
"""

from __future__ import annotations

import codecs
import io
import lzma
from collections.abc import Callable
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charloom.functions.text import normalize_newlines

SHARD_PATTERN = r"^landing/[^/]*\.xz$"
TEXT_PATTERN = r"^landing/[^/]*\.txt$"


#: Replaced versions whose keys are sent to every task, at about 100 bytes each.
SENT_VERSIONS = 1_000_000
#: Bytes that are decompressed at a time.
PIECE_BYTES = 1 << 20


def current_files(folder_log: DataFrame, all_versions: bool = False) -> DataFrame:
    """The folder as it is now: per path one row with the greatest modification_time
    (copies of one (path, time) are identical). With `all_versions`, one row
    for each path and time.

    A first pass reads only paths and times. If the log holds copies, or more replaced
    versions than can be sent to the tasks, the rows are shuffled by path."""
    key = ["path", "modification_time"]
    versions = folder_log.groupBy(*key).agg(F.count("*").alias("copies")).withColumn(
        "newest", F.max("modification_time").over(Window.partitionBy("path")))
    replaced = versions.where("modification_time < newest")
    n_copies, n_replaced = versions.agg(
        F.sum(F.col("copies") - 1), F.count_if(F.col("modification_time") < F.col("newest"))).first()
    if n_copies:
        folder_log = folder_log.dropDuplicates(key)
    if all_versions or not n_replaced:
        return folder_log
    if n_replaced <= SENT_VERSIONS:
        return folder_log.join(F.broadcast(replaced.select(*key)), key, "left_anti")
    payload = [c for c in folder_log.columns if c != "path"]
    latest = folder_log.groupBy("path").agg(F.max_by(F.struct(*payload), "modification_time").alias("f"))
    return latest.select("path", "f.*").select(folder_log.columns)


def is_shard(path: Column) -> Column:
    """Directly under landing/ and ending '.xz', case-sensitive."""
    return path.rlike(SHARD_PATTERN)


def is_text_file(path: Column) -> Column:
    """Directly under landing/ and ending '.txt'."""
    return path.rlike(TEXT_PATTERN)


def list_shards(folder_log: DataFrame) -> DataFrame:
    """The xz shards of the landing folder: path, length, modification_time.

    Empty files and names starting with '_' are listed; '.XZ', '.xz.part',
    '.txt' and files in subfolders are not. Only the listing columns are read
    when the caller does not ask for content."""
    files = current_files(folder_log.where(is_shard(F.col("path"))).select("path", "modification_time", "length"))
    return files.select("path", "length", "modification_time")


def decode_stream(source: BinaryIO, write: Callable[[str], object]) -> tuple[str, str | None, int | None]:
    """Decompress an xz stream piece by piece, decode it as strict UTF-8 with universal
    newlines and pass the text on to `write`. Returns (status, reason, decompressed
    bytes); status is 'ok', 'bad_xz' (empty, truncated or not xz) or 'bad_utf8'.
    A bad file may have written the text before the fault."""
    utf8 = codecs.getincrementaldecoder("utf-8")()
    newlines = io.IncrementalNewlineDecoder(None, translate=True)
    n_bytes, fault = 0, None
    try:
        with lzma.open(source, format=lzma.FORMAT_XZ) as unpacked:
            while True:
                piece = unpacked.read(PIECE_BYTES)
                begin = n_bytes - len(utf8.getstate()[0])
                n_bytes += len(piece)
                if fault is None:
                    try:
                        write(newlines.decode(utf8.decode(piece, final=not piece), final=not piece))
                    except UnicodeDecodeError as exc:
                        fault = f"utf-8: {exc.reason} at byte {begin + exc.start}"
                if not piece:
                    break
    except (lzma.LZMAError, EOFError) as exc:
        return "bad_xz", f"xz: {exc}", None
    return ("bad_utf8", fault, n_bytes) if fault else ("ok", None, n_bytes)


def decode_shard(content: bytes | None) -> tuple[str, str | None, int | None, str | None]:
    """(status, reason, decompressed bytes, text) of one xz file, by `decode_stream`."""
    if not content:
        return "bad_xz", "no such file" if content is None else "empty file", None, None
    pieces: list[str] = []
    status, reason, n_bytes = decode_stream(io.BytesIO(content), pieces.append)
    return status, reason, n_bytes, "".join(pieces) if status == "ok" else None


DECODED_FIELDS = [("status", T.StringType()), ("reason", T.StringType()), ("n_bytes", T.LongType()),
                  ("text", T.StringType())]


def _decode_task(keep: list[str]):
    def run(batches):
        for batch in batches:
            out = [decode_shard(c) for c in batch.column("content").to_pylist()]
            arrays = [batch.column(k) for k in keep] + [
                pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.string()),
                pa.array([o[2] for o in out], pa.int64()), pa.array([o[3] for o in out], pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, keep + [f for f, _ in DECODED_FIELDS])
    return run


def decode_shards(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(path, content, ...) -> (path, kept columns..., status, reason,
    n_bytes, text), one file per row.

    Files are spread over tasks first so that large shards decompress in
    parallel; the number of files is small next to their bytes."""
    keep = ["path"] + [k for k in (keep or []) if k != "path"]
    src = files.select(*keep, "content")
    n = src.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < n:
        src = src.repartition(n, "path")
    schema = T.StructType([src.schema[k] for k in keep] + [T.StructField(f, t) for f, t in DECODED_FIELDS])
    return src.mapInArrow(_decode_task(keep), schema)


def require_ok(decoded: DataFrame, what: str = "shard") -> DataFrame:
    """path, text; fails the query, naming a path, when any file did not decode."""
    err = F.raise_error(F.concat(F.lit(f"cannot read {what} "), F.col("path"), F.lit(": "),
                                 F.coalesce(F.col("reason"), F.col("status"))))
    # In a filter, the check also runs when the text isn't read.
    return decoded.where(F.when(F.col("status") == "ok", F.lit(True)).otherwise(err.cast("boolean"))).select("path", "text")


def read_xz_corpus(folder_log: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Whole-file documents (path, text) of the listed shards, or of `paths`.

    Strict: a truncated, empty, non-xz or non-UTF-8 file fails the query
    naming its path, and so does a path that isn't listed."""
    listed = folder_log.where(is_shard(F.col("path"))).select("path", "modification_time", "content")
    if paths is None:
        return require_ok(decode_shards(current_files(listed)))
    wanted = folder_log.sparkSession.createDataFrame([(p,) for p in sorted(set(paths))], "path string")
    files = current_files(listed.join(F.broadcast(wanted), "path", "left_semi"))
    return require_ok(decode_shards(wanted.join(files, "path", "left")))


def read_text_corpus(folder_log: DataFrame) -> DataFrame:
    """Plain UTF-8 files directly under landing/ ending '.txt': (path, text),
    strict UTF-8, universal newlines, a leading BOM kept as U+FEFF, nothing
    trimmed. Invalid UTF-8 fails the query naming the path. Decoding stays in
    the JVM."""
    files = current_files(folder_log.where(is_text_file(F.col("path"))).select("path", "modification_time", "content"))
    err = F.raise_error(F.concat(F.lit("invalid UTF-8 in "), F.col("path")))
    # In a filter, the check also runs when the text isn't read.
    files = files.where(F.when(F.is_valid_utf8(F.col("content")), F.lit(True)).otherwise(err.cast("boolean")))
    return files.select("path", normalize_newlines(F.decode(F.col("content"), "UTF-8")).alias("text"))


def shard_compression_report(folder_log: DataFrame) -> DataFrame:
    """Per listed shard: path, length, status, n_bytes (decompressed, null
    unless ok) and n_chars (code points after newline normalisation)."""
    files = current_files(folder_log.where(is_shard(F.col("path"))).select("path", "modification_time", "length", "content"))
    decoded = decode_shards(files, keep=["length"])
    ok = F.col("status") == "ok"
    return decoded.select(
        "path", "length", "status", F.when(ok, F.col("n_bytes")).alias("n_bytes"),
        F.when(ok, F.length("text").cast("bigint")).alias("n_chars"))


def _clean_task(batches):
    for batch in batches:
        contents = batch.column("content").to_pylist()
        texts = [None if c is None else c.decode("utf-8", errors="ignore").replace("\r", "") for c in contents]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(texts, pa.string())], ["path", "text"])


def clean_bytes(files: DataFrame, content_col: str = "content") -> DataFrame:
    """(path, content) -> (path, text): decode UTF-8 dropping every byte that
    is not part of a valid sequence, keep a real U+FFFD and a BOM, then delete
    every CR."""
    return files.select("path", F.col(content_col).alias("content")).mapInArrow(_clean_task, "path string, text string")


def file_history(folder_log: DataFrame) -> DataFrame:
    """Every version of every listed shard in a folder log: path,
    modification_time, length, status, n_bytes (null unless ok), is_latest.

    Repeated rows of one (path, modification_time) are copies and count once;
    `is_latest` marks the version the folder holds now. Each version is
    decoded once, so the history costs one pass over the shard bytes."""
    listed = folder_log.where(is_shard(F.col("path"))).select("path", "modification_time", "length", "content")
    versions = current_files(listed, all_versions=True)
    decoded = decode_shards(versions, keep=["modification_time", "length"])
    newest = F.max("modification_time").over(Window.partitionBy("path"))
    return decoded.select("path", "modification_time", "length", "status",
                          F.when(F.col("status") == "ok", F.col("n_bytes")).alias("n_bytes"),
                          (F.col("modification_time") == newest).alias("is_latest"))
