"""Jobs that cut corpora into next-character windows and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.operators.sequences import BLOCK_SIZE, window_totals
from charloom.plans.prepare import prepare
from charloom.sources.tables import read_table


def window_counts_per_split(spark: SparkSession, folder: str, block: int = BLOCK_SIZE) -> DataFrame:
    """How many next-character training examples of `block` characters each
    split of the `documents` table yields, with checksums of their ids.

    Split: first 90% of doc_ids train, the rest val. Vocabulary: all distinct
    code points, ids in code-point order. Windows tile each text with length
    and stride `block`. One row per split with windows: split, n_docs
    (documents with a window), n_windows, sum_x, sum_y."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    corpus = prepare(docs)
    per_doc = window_totals(corpus.docs, corpus.vocab, block, block, keys=["split", "doc_id"])
    return (per_doc.where(F.col("n_windows") > 0).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_windows").alias("n_windows"),
                 F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y")))
