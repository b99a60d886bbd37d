"""Streaming merge of the document change feed into a current corpus table.

Each micro-batch keeps, per doc_id, its newest version (greatest updated_at,
then ingested_at) and upserts it by doc_id, deletes included as tombstones so
that an older version arriving late cannot bring a document back. The current
corpus is the winners that are not deletes and have text. The result does not
depend on arrival order or batching, and merging the same rows twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.session import new_scratch_dir
from charloom.sources.feed import FEED_COLUMNS, latest_versions
from charloom.streaming.keyed_table import KeyedTable
from charloom.streaming.sources import run_until_caught_up, table_stream

CORPUS_COLUMNS = ("doc_id", "shard_path", "position", "lang", "text", "updated_at")


class FeedMerge:
    """The current-corpus table of one feed under `root`."""

    def __init__(self, root: str, compact_every: int = 50):
        self.root = root.rstrip("/")
        self.table = KeyedTable(f"{self.root}/corpus", ["doc_id"], ["updated_at", "ingested_at"])
        self.checkpoint = f"{self.root}/checkpoint"
        self.compact_every = compact_every

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest_versions(batch, FEED_COLUMNS), batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.table.compact(batch.sparkSession, batch_id)

    def run(self, feed: DataFrame) -> None:
        run_until_caught_up(feed, self.handle, self.checkpoint)

    def current_corpus(self, spark: SparkSession) -> DataFrame:
        state = self.table.current(spark)
        if state is None:
            return spark.createDataFrame([], "doc_id bigint, shard_path string, position int, lang string, "
                                             "text string, updated_at timestamp")
        live = state.where((F.col("op") != F.lit("delete")) & F.col("text").isNotNull())
        return live.select(*CORPUS_COLUMNS)


def upsert_corpus_docs(spark: SparkSession, folder: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the corpus_docs feed of `folder` into the current corpus table
    and return it: doc_id, shard_path, position, lang, text, updated_at."""
    job = FeedMerge(root or new_scratch_dir(spark, "feed-merge"))
    job.run(table_stream(spark, folder, "corpus_docs", max_files_per_trigger))
    return job.current_corpus(spark)
