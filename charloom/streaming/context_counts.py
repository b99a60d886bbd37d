"""A table of contexts and their next characters, kept current as documents change.

Each micro-batch finds the documents whose newest version it changes. The contexts of
their earlier texts are counted with a minus, those of the new texts with a plus, and
only these differences are written. Unchanged documents are not read again. Batches
replace their own rows when Spark replays them, and read the state before themselves, so
that a restart neither loses nor doubles a count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.operators.contexts import CONTEXT_LENGTH, count_contexts
from charloom.operators.vocab import Vocabulary, distinct_code_points
from charloom.session import new_scratch_dir
from charloom.sources.feed import latest_versions
from charloom.streaming.keyed_table import BatchLog, KeyedTable
from charloom.streaming.sources import run_until_caught_up, table_stream


class ContextTable:
    """The current documents of a feed and the counts of their contexts, under `root`."""

    def __init__(self, root: str, k: int = CONTEXT_LENGTH):
        self.k = k
        self.documents = KeyedTable(f"{root}/documents", ["doc_id"], ["updated_at", "ingested_at"])
        self.changes = BatchLog(f"{root}/changes")
        self.checkpoint = f"{root}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Count what one micro-batch of document versions changes."""
        spark = batch.sparkSession
        new = latest_versions(batch, ("doc_id", "op", "text", "updated_at", "ingested_at"))
        self.documents.upsert(new, batch_id)
        new = spark.read.parquet(self.documents.log_path).where(F.col("batch_id") == batch_id).drop("batch_id")
        texts = new.select("doc_id", _text().alias("text"), F.lit(1).alias("sign"))
        old = self.documents.current(spark, below=batch_id)
        if old is not None:
            touched = old.join(new.select("doc_id", F.struct("updated_at", "ingested_at").alias("version")), "doc_id")
            known = F.struct("updated_at", "ingested_at")
            # A version that isn't newer than the known one changes nothing.
            late = touched.where(F.col("version") <= known).select("doc_id")
            texts = texts.join(late, "doc_id", "left_anti").union(
                touched.where(F.col("version") > known).select("doc_id", _text(), F.lit(-1)))
        texts = texts.where("text is not null").persist()
        points = sorted(r.cp for r in distinct_code_points(texts).collect())
        counted = count_contexts(texts, Vocabulary(np.array(points, np.uint32)), self.k, keys=["sign"]).where("context != ''")
        changes = counted.groupBy("context", "next_char").agg(F.sum(F.col("n") * F.col("sign")).alias("n")).where("n != 0")
        self.changes.append(changes, batch_id)
        texts.unpersist()

    def run(self, feed: DataFrame) -> None:
        run_until_caught_up(feed, self.handle, self.checkpoint)

    def counts(self, spark: SparkSession) -> DataFrame:
        """`context, next_char, n` over all current texts."""
        changes = self.changes.read(spark)
        if changes is None:
            return spark.createDataFrame([], "context string, next_char string, n long")
        return changes.groupBy("context", "next_char").agg(F.sum("n").alias("n")).where("n != 0")


def _text():
    """The text that a version gives the corpus: none if it deletes the document."""
    return F.when(F.col("op") != "delete", F.col("text"))


def stream_context_counts(spark: SparkSession, folder: str, root: str | None = None, k: int = CONTEXT_LENGTH,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the document feed of `folder` into the table of contexts, and return it:
    how often each character follows each context of 1 to k characters."""
    table = ContextTable(root or new_scratch_dir(spark, "context-table"), k)
    table.run(table_stream(spark, folder, "corpus_docs", max_files_per_trigger))
    return table.counts(spark)
