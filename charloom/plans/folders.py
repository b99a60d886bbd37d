"""Plain files in and out: a folder of xz shards exported as the text and
vocabulary files that a trainer reads, and books turned into training windows."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.operators import vocab as vocab_ops
from charloom.operators.sequences import BLOCK_SIZE, next_token_windows
from charloom.plans.shards import TRAIN_FRACTION
from charloom.session import new_scratch_dir
from charloom.sources.plain_files import file_names, new_file, open_stream
from charloom.sources.shards import clean_bytes, decode_stream
from charloom.sources.storage import write_table
from charloom.sources.tables import read_table
from charloom.sources.vocab_files import write_vocab_file


class _BadShard(Exception):
    """A shard that doesn't decode: status and reason."""


def _write_text(shard: str, file: str) -> tuple[int, set[str]]:
    """Write a shard's text to a file piece by piece. Returns its UTF-8 bytes and its characters."""
    chars: set[str] = set()
    with open_stream(shard) as source, new_file(file) as out:
        def write(text: str) -> None:
            chars.update(text)
            out.write(text.encode())

        status, reason, _ = decode_stream(source, write)
        if status != "ok":
            raise _BadShard(status, reason)
        return out.tell(), chars


def _export_task(landing_dir: str):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    n_bytes, chars = _write_text(f"{landing_dir}/{row['path'].rsplit('/', 1)[1]}", row["file"])
                    row |= {"n_bytes": n_bytes, "chars": "".join(sorted(chars)), "status": "ok", "reason": None}
                except _BadShard as bad:
                    row |= dict(zip(("n_bytes", "chars", "status", "reason"), (0, "", *bad.args)))
                yield pa.RecordBatch.from_pylist([row], pa.schema(
                    [(k, pa.int64() if k == "n_bytes" else pa.string()) for k in row]))
    return run


def _read_task(batches):
    for batch in batches:
        for i, file in enumerate(batch.column("file").to_pylist()):
            with open_stream(file) as source:
                text = source.read().decode()
            row = batch.slice(i, 1)
            yield pa.RecordBatch.from_arrays([*row.columns[:3], pa.array([text])], ["split", "path", "byte_start", "text"])


def export_folder_text(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                       train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Export every xz shard directly in `landing_dir` as plain text, by split.

    By name order the first 90% of the shards are train, the rest val. Each
    shard that decodes becomes one UTF-8 file; a split's files, joined in name
    order, are its text. Shards are never gathered: a task holds one at a time.

    `out_dir` then has three tables, each replaced as a whole by a later run:
    `files` (split, path, file, n_bytes) lists the text files, `vocab` is the
    vocabulary file of both splits, and `quarantine` names each shard that did
    not decode, with the reason. Every run's text files lie in a folder of their
    own, so a reader of the earlier `files` isn't disturbed.

    Returns split, path, byte_start (where the shard begins in its split's text)
    and text, read back from the files."""
    out_dir = (out_dir or new_scratch_dir(spark, "text")).rstrip("/")
    landing_dir = landing_dir.rstrip("/")
    run_dir = f"{out_dir}/run-{uuid.uuid4().hex[:12]}"
    names = sorted(n for n in file_names(landing_dir) if n.endswith(".xz"))
    n_train = int(len(names) * train_fraction)
    label = landing_dir.rsplit("/", 1)[-1]
    rows = [(split, f"{label}/{name}", f"{run_dir}/{split}/part-{i:08d}.txt")
            for i, name in enumerate(names) for split in ["train" if i < n_train else "val"]]
    listing = spark.createDataFrame(rows, "split string, path string, file string").repartition(max(1, min(len(rows), 10_000)))
    write_table(listing.mapInArrow(_export_task(landing_dir), "split string, path string, file string, n_bytes long, "
                                   "chars string, status string, reason string"), f"{run_dir}/shards")
    shards = spark.read.parquet(f"{run_dir}/shards")
    good = shards.where("status = 'ok'")
    write_table(shards.where("status != 'ok'").select("path", "status", "reason"), f"{out_dir}/quarantine")
    write_vocab_file(vocab_ops.build_vocab(good, "chars"), f"{out_dir}/vocab")
    write_table(good.select("split", "path", "file", "n_bytes"), f"{out_dir}/files")
    before = Window.partitionBy("split").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = spark.read.parquet(f"{out_dir}/files").select(
        "split", "path", F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("byte_start"), "file")
    return files.repartition("path").mapInArrow(_read_task, "split string, path string, byte_start long, text string")


def prepare_text_files(spark: SparkSession, folder: str, out_dir: str | None = None, block: int = BLOCK_SIZE,
                       train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Next-character windows of the books in `text_files`: split, path, start, x, y.

    Bytes that aren't UTF-8 and every CR are dropped. By path order the first 90%
    of the books are train, the rest val; one vocabulary covers all. Windows are
    written below `out_dir` by split, with the vocabulary file beside them, and
    read back. A book of at most `block` characters has no window."""
    out_dir = out_dir or new_scratch_dir(spark, "books")
    books = read_table(spark, folder, "text_files")
    rank, n = F.row_number().over(Window.orderBy("path")), F.count(F.lit(1)).over(Window.partitionBy())  # one row per file
    splits = books.select("path").withColumn("split", F.when(rank <= F.floor(n * F.lit(train_fraction)), "train").otherwise("val"))
    write_table(clean_bytes(books.select("path", "content").repartition("path")).join(splits, "path"), f"{out_dir}/texts")
    texts = spark.read.parquet(f"{out_dir}/texts")
    vocab = vocab_ops.collect_vocabulary(texts)
    write_vocab_file(vocab.to_df(spark), f"{out_dir}/vocab")
    windows = next_token_windows(texts, vocab, block, keys=["split", "path"])
    windows.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/windows")
    schema = "path string, start int, x array<int>, y array<int>, split string"
    return spark.read.schema(schema).parquet(f"{out_dir}/windows").select("split", "path", "start", "x", "y")
