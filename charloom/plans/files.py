"""Jobs that write corpora and vocabularies to storage and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.functions.text import code_points
from charloom.operators import vocab as vocab_ops
from charloom.plans.prepare import current_corpus, prepared_corpus
from charloom.session import new_scratch_dir
from charloom.sources import storage
from charloom.sources import vocab_files as vf
from charloom.sources.tables import read_table


def write_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the split-labelled current corpus partitioned by split (replacing
    earlier output) and return it read back: split, doc_id, text."""
    out_dir = out_dir or new_scratch_dir(spark, "corpus")
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    storage.write_corpus(corpus.docs, out_dir)
    return storage.read_corpus(spark, out_dir)


def write_vocab(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the current corpus's vocabulary file and return one row read
    back from it: n_chars (entries), n_bytes, content."""
    out_dir = out_dir or new_scratch_dir(spark, "vocab")
    vocab = vocab_ops.build_vocab(current_corpus(spark, folder))
    vf.write_vocab_file(vocab, out_dir)
    files = vf.read_vocab_file_bytes(spark, out_dir)
    content = F.coalesce(F.aggregate(F.array_sort(F.collect_list(F.struct("path", "content"))),
                                     F.lit(b"").cast("binary"), lambda acc, f: F.concat(acc, f["content"])),
                         F.lit(b"").cast("binary"))
    one = files.agg(content.alias("content"))
    n = (F.size(code_points(F.decode("content", "UTF-8"))) / 2).cast("int")
    return one.select(n.alias("n_chars"), F.octet_length("content").cast("bigint").alias("n_bytes"), "content")


def read_vocab(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """path, ch, token_id of every valid stored vocabulary file; invalid files
    give no rows and are written to a report (path, reason)."""
    report_dir = report_dir or new_scratch_dir(spark, "vocab-report")
    entries, invalid = vf.read_vocab(read_table(spark, folder, "vocab_files"))
    invalid.write.mode("overwrite").parquet(report_dir)
    return entries
