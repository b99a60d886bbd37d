"""Streaming sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table `name` of `folder` as a stream of file arrivals.

    The table may be one Parquet file `<name>.parquet` or a folder of them;
    files added later are picked up as new micro-batches."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """A landing folder read as a stream of arriving files, in the folder-log
    layout (path, modification_time, length, content); paths are made
    relative to `root` (default: the landing folder's parent)."""
    root = (root or landing_dir.rstrip("/").rsplit("/", 1)[0]).rstrip("/") + "/"
    raw = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
    rel = F.expr(f"substring(path, instr(path, '{root}') + {len(root)})")
    return raw.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length",
                      "content")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str | None = None) -> None:
    """Process everything available now, micro-batch by micro-batch, then
    stop. Progress lives in `checkpoint`: a later call with the same folder
    resumes after the last committed batch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
