"""Exact copies across the split: val documents whose text also occurs in train.

The corpus holds exact copies of documents. A val document with a train copy
measures nothing the model has not seen, so val loss is only meaningful once
these are known. Texts are compared whole, exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.functions.text import n_chars
from charloom.plans.prepare import prepare
from charloom.sources.tables import read_table

# Expected result of val_train_copies in DuckDB SQL over the documents table.
VAL_TRAIN_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, text, row_number() OVER (ORDER BY doc_id) AS rn, count(*) OVER () AS n FROM documents),
sp AS (
  SELECT doc_id, text, CASE WHEN rn <= floor(0.9::DOUBLE * n) THEN 'train' ELSE 'val' END AS split FROM d),
tr AS (SELECT text, count(*) AS c FROM sp WHERE split = 'train' GROUP BY text)
SELECT v.doc_id, length(v.text)::BIGINT AS n_chars, tr.c AS n_train_copies
FROM sp v JOIN tr ON v.text = tr.text
WHERE v.split = 'val'"""


def cross_split_copies(docs: DataFrame) -> DataFrame:
    """(split, doc_id, text) -> doc_id, n_chars, n_train_copies: every val
    document whose exact text is the text of at least one train document,
    with the number of such train documents.

    Texts are keyed by their SHA-256 digest and the text's length, so only
    fixed-size keys cross the shuffle. The train side is counted per key
    first: the aggregation combines map-side, so one text copied into a third
    of the corpus reaches the join as one row. The val side joins those
    counts by key. A val text copied many times is a skewed key on that side,
    which AQE's skew-join handling splits across tasks."""
    keyed = docs.select("split", "doc_id", F.sha2(F.col("text"), 256).alias("digest"),
                        n_chars(F.col("text")).alias("n_chars"))
    train = (keyed.where(F.col("split") == "train").groupBy("digest", "n_chars")
             .agg(F.count(F.lit(1)).alias("n_train_copies")))
    val = keyed.where(F.col("split") == "val")
    return val.join(train, ["digest", "n_chars"]).select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "n_train_copies")


def val_train_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies across the 90/10 doc_id split of the `documents` table:
    doc_id, n_chars, n_train_copies of each val document with a train copy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cross_split_copies(prepare(docs, with_vocab=False).docs)
