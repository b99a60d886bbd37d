"""From raw documents to token ids in five stages.

Toxic documents go; of near-duplicates one stays; documents with benchmark passages
go; secrets are blanked out; what is left is encoded. Each stage reads what the one
before wrote, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.contamination import find_benchmark_passages
from charloom.llm.secrets import fit_on_sample, redact
from charloom.llm.similar_sets import similar_groups
from charloom.llm.toxicity import fit_on_labels, score_texts
from charloom.llm.word_table import encode_documents
from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table


def _keeping_columns(docs: DataFrame, results: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `work` makes of the documents, with exactly their columns. Those named like
    one of its result columns have another name in the meantime."""
    aside = {c: f"{c} of the document" for c in docs.columns if c in results}
    return work(docs.withColumnsRenamed(aside)).select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the model, learnt from `labels`, doesn't call toxic. Null and empty texts stay."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return _keeping_columns(docs, ["score", "predicted"], lambda d: score_texts(d, model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one copy of repeated rows."""
    kept = similar_groups(docs).where("doc_id <=> component_id").select("doc_id").distinct().alias("kept")
    return docs.alias("all").join(kept, F.col("all.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of a `benchmark` item. Null and empty texts stay."""
    items = read_table(spark, sf_dir, "benchmark")
    return _keeping_columns(docs, ["n_words", "hits", "items"], lambda d: find_benchmark_passages(d, items).where("size(hits) = 0"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets replaced by a mark and n_chars counted anew."""
    blanked = _keeping_columns(docs, ["secrets"], lambda d: redact(d, fit_on_sample(d)))
    return blanked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`doc_id, n_tokens, ids` of every document."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), ["doc_id"])
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; every stage's result stays in the shared scratch folder."""
    folder = new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
