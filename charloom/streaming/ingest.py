"""Streaming ingest of arriving xz shard files into a corpus table keyed by path.

Each micro-batch keeps eligible arrivals (directly under landing/, ending
'.xz', case-sensitive), drops repeated (path, modification_time) arrivals,
decompresses and decodes the others (strict UTF-8, universal newlines) and
upserts (path, modification_time, status, reason, text) by path, newest
modification_time winning. Every arrival that fails goes to the quarantine,
also when a good one follows in the same micro-batch. The corpus is the rows whose
newest arrival decoded; a path whose newest arrival failed is absent (an older
good version is not kept) and its failure is in the quarantine log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.session import new_scratch_dir
from charloom.sources import shards as shard_src
from charloom.streaming.keyed_table import BatchLog, KeyedTable, latest_by
from charloom.streaming.sources import run_until_caught_up, table_stream


class ShardIngest:
    """The tables of one ingest: corpus state and quarantine under `root`."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.corpus = KeyedTable(f"{self.root}/corpus", ["path"], ["modification_time"])
        self.quarantine = BatchLog(f"{self.root}/quarantine")
        self.checkpoint = f"{self.root}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.where(shard_src.is_shard(F.col("path"))).select("path", "modification_time", "content")
        arrivals = arrivals.dropDuplicates(["path", "modification_time"])
        decoded = shard_src.decode_shards(arrivals, keep=["modification_time"]).persist()
        try:
            rows = decoded.select("path", "modification_time", "status", "reason", "text")
            self.corpus.upsert(latest_by(rows, ["path"], ["modification_time"]), batch_id)
            self.quarantine.append(decoded.where(F.col("status") != "ok").select(
                "path", "modification_time", "status", "reason"), batch_id)
        finally:
            decoded.unpersist()

    def run(self, arrivals: DataFrame) -> None:
        """Process every arrival available now; resumes from the checkpoint."""
        run_until_caught_up(arrivals, self.handle, self.checkpoint)

    def current_corpus(self, spark: SparkSession) -> DataFrame:
        """path, modification_time, text of every path whose newest arrival decoded."""
        state = self.corpus.current(spark)
        if state is None:
            return spark.createDataFrame([], "path string, modification_time timestamp, text string")
        return state.where(F.col("status") == "ok").select("path", "modification_time", "text")

    def quarantined(self, spark: SparkSession) -> DataFrame | None:
        return self.quarantine.read(spark)


def ingest_shards_stream(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the shard_files folder log of `folder` into a corpus table and
    return the current corpus: path, modification_time, text."""
    job = ShardIngest(root or new_scratch_dir(spark, "shard-ingest"))
    job.run(table_stream(spark, folder, "shard_files", max_files_per_trigger))
    return job.current_corpus(spark)
