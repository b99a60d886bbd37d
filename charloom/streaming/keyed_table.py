"""Keyed tables that streaming micro-batches upsert into.

A table is a log of upserts partitioned by micro-batch id, plus compacted
bases. Micro-batch b writes only its own rows and replaces partition
batch_id=b (dynamic partition overwrite), so a batch that Spark replays after
a failure or restart rewrites the same rows: nothing is lost or written twice.
Writes cost as much as the batch, never a copy of the whole table.

The current state is, per key, the row with the greatest order columns over
the newest base and the log written after it: one hash aggregation with
map-side partial aggregation. `compact` folds the log into a new base so that
reads stay bounded as batches accumulate. Because the winner is a maximum,
the state does not depend on arrival order, and upserting the same rows
again changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_VERSION = re.compile(r"/version=(\d+)/")


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key the row with the greatest `order` columns (rows equal in them
    must be copies)."""
    payload = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(best.alias("_w")).select(*key, *[F.col("_w")[c].alias(c) for c in payload])


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class KeyedTable:
    """An upsert table at `path` keyed by `key`, newest by `order`."""

    def __init__(self, path: str, key: Sequence[str], order: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write micro-batch `batch_id`'s rows, replacing any earlier attempt."""
        (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.log_path))

    def _base_versions(self, spark: SparkSession) -> list[int]:
        base = _read(spark, self.base_path)
        if base is None:
            return []
        return sorted({int(m.group(1)) for f in base.inputFiles() for m in [_VERSION.search(f)] if m})

    def current(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        """The state after every batch below `below` (all batches when None);
        None when nothing was written yet."""
        versions = [v for v in self._base_versions(spark) if below is None or v < below]
        parts = []
        after = -1
        if versions:
            after = versions[-1]
            base = _read(spark, self.base_path)
            parts.append(base.where(F.col("version") == after).drop("version"))
        log = _read(spark, self.log_path)
        if log is not None:
            log = log.where(F.col("batch_id") > after)
            if below is not None:
                log = log.where(F.col("batch_id") < below)
            parts.append(log.drop("batch_id"))
        if not parts:
            return None
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        return latest_by(merged, self.key, self.order)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold every batch up to `batch_id` into base version `batch_id`."""
        state = self.current(spark, below=batch_id + 1)
        if state is None:
            return
        (state.withColumn("version", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.base_path))


class BatchLog:
    """An append-only table written once per micro-batch id, idempotently."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        df = _read(spark, self.path)
        if df is None:
            return None
        if below is not None:
            df = df.where(F.col("batch_id") < below)
        return df
