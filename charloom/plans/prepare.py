"""Shared first steps of the corpus jobs: current documents, split, vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from charloom.operators.split import split_column
from charloom.operators.ordering import split_threshold
from charloom.operators.vocab import Vocabulary, collect_vocabulary
from charloom.sources.feed import current_documents
from charloom.sources.tables import read_table

TRAIN_FRACTION = 0.9


@dataclass
class PreparedCorpus:
    """Documents with their split, persisted, and the vocabulary."""

    docs: DataFrame  # split, doc_id, text and any requested columns
    n_docs: int
    n_train: int
    vocab: Vocabulary | None

    @property
    def n_val(self) -> int:
        return self.n_docs - self.n_train


def current_corpus(spark: SparkSession, folder: str, columns=("text",)) -> DataFrame:
    """Current documents of the corpus_docs feed in `folder`."""
    return current_documents(read_table(spark, folder, "corpus_docs"), columns)


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Hash-partition `df` by `key` when it has fewer partitions than the
    cluster has cores (a few large files or one row group), so per-character
    work runs on every core. Inputs already split finer are left alone."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def prepare(docs: DataFrame, train_fraction: float = TRAIN_FRACTION, with_vocab: bool = True,
            vocab: Vocabulary | None = None, key: str = "doc_id") -> PreparedCorpus:
    """Persist `docs` (doc_id, text, ...), label the split and build the
    vocabulary of all texts unless one is given.

    The documents are persisted (memory, spilling to disk) because the split
    threshold, the vocabulary and the job itself each read them; a lost
    block is recomputed from the source."""
    docs = spread(docs, key).persist(StorageLevel.MEMORY_AND_DISK)
    n = docs.count()
    threshold, k = split_threshold(docs, key, n, train_fraction)
    labelled = docs.withColumn("split", split_column(threshold, k, n, key))
    cols = ["split", key] + [c for c in docs.columns if c != key]
    labelled = labelled.select(*cols)
    if vocab is None and with_vocab:
        vocab = collect_vocabulary(docs)
    return PreparedCorpus(labelled, n, k, vocab)


def prepared_corpus(spark: SparkSession, folder: str, columns=("text",), with_vocab: bool = True,
                    train_fraction: float = TRAIN_FRACTION) -> PreparedCorpus:
    """Current corpus_docs documents of `folder`, split and with vocabulary."""
    return prepare(current_corpus(spark, folder, columns), train_fraction, with_vocab)
