"""Character vocabularies: build, encode, decode, and report gaps.

A vocabulary is the sorted set of distinct code points of a corpus; a
character's id is the number of distinct code points below it. Unicode bounds
its size (1,114,112), so a vocabulary may be collected and shipped to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charloom.functions import kernels
from charloom.functions.text import code_points

UNICODE_SIZE = 0x110000


@dataclass(frozen=True)
class Vocabulary:
    """Sorted code points; token id = position."""

    code_points: np.ndarray

    @staticmethod
    def from_chars(chars) -> "Vocabulary":
        cps = np.array(sorted({ord(c) for c in chars}), dtype=np.uint32)
        return Vocabulary(cps)

    @property
    def size(self) -> int:
        return int(len(self.code_points))

    @property
    def chars(self) -> list[str]:
        return [chr(int(c)) for c in self.code_points]

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as a (ch, token_id) table."""
        rows = [(ch, i) for i, ch in enumerate(self.chars)]
        return spark.createDataFrame(rows, "ch string, token_id int")

    def encode_py(self, text: str) -> list[int]:
        cps = np.array([ord(c) for c in text], dtype=np.uint32)
        ids, known = kernels.lookup_ids(self.code_points, cps)
        if not known.all():
            raise KeyError(text[int(np.argmin(known))])
        return ids.tolist()


def _distinct_cps_task(text_col: str):
    def run(batches):
        for batch in kernels.text_slices(batches, text_col):
            cps, _, _ = kernels.text_code_points(batch.column(text_col))
            u = np.unique(cps)
            yield pa.RecordBatch.from_arrays([pa.array(u.astype(np.int32))], ["cp"])
    return run


def distinct_code_points(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct code points (as int `cp`) of a text column.

    Each Arrow batch is reduced to its own distinct code points in the task,
    then a hash aggregation merges them: the shuffle carries at most a few
    hundred values per batch, not one row per character."""
    per_batch = df.select(text_col).mapInArrow(_distinct_cps_task(text_col), "cp int")
    return per_batch.distinct()


def collect_vocabulary(df: DataFrame, text_col: str = "text") -> Vocabulary:
    """The vocabulary of a text column, on the driver (bounded by Unicode)."""
    cps = sorted(r["cp"] for r in distinct_code_points(df, text_col).collect())
    return Vocabulary(np.array(cps, dtype=np.uint32))


def build_vocab(df: DataFrame, text_col: str = "text") -> DataFrame:
    """(ch, token_id): distinct code points of the texts, ids dense from 0 in
    code-point order. Per-document distinct sets are merged by a hash
    aggregation; the final numbering sees at most 1,114,112 rows."""
    chars = (df.select(F.explode(F.array_distinct(code_points(F.col(text_col)))).alias("ch"))
             .distinct())
    return chars.select("ch", (F.row_number().over(Window.orderBy("ch")) - 1).cast("int").alias("token_id"))


def vocabulary_from_table(vocab_df: DataFrame, ch: str = "ch") -> Vocabulary:
    """Collect a (ch, token_id) table whose ids follow code-point order."""
    rows = vocab_df.select(ch, "token_id").orderBy("token_id").collect()
    chars = [r[ch] for r in rows]
    vocab = Vocabulary.from_chars(chars)
    if vocab.chars != chars:
        raise ValueError("vocabulary ids do not follow code-point order")
    return vocab


def _encode_task(cps_vocab: np.ndarray, text_col: str, out_fields: list[str], on_unknown: str):
    def run(batches):
        for batch in kernels.text_slices(batches, text_col):
            cps, coff, nulls = kernels.text_code_points(batch.column(text_col))
            ids, known = kernels.lookup_ids(cps_vocab, cps)
            if not known.all():
                if on_unknown == "error":
                    bad = int(cps[int(np.argmin(known))])
                    raise ValueError(f"character {chr(bad)!r} (U+{bad:04X}) is not in the vocabulary")
                keep_csum = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])
                coff = keep_csum[coff]
                ids = ids[known]
            arrays = [batch.column(f) for f in out_fields]
            arrays.append(kernels.ragged_list_array(ids, coff, pa.int32(), nulls))
            yield pa.RecordBatch.from_arrays(arrays, out_fields + ["ids"])
    return run


def encode_text(df: DataFrame, vocab: Vocabulary, text_col: str = "text",
                on_unknown: str = "error", keep: list[str] | None = None) -> DataFrame:
    """Add `ids` (array<int>): one token id per code point of `text_col`.

    on_unknown='error' fails on a character outside the vocabulary; 'drop'
    skips such characters. Null text gives null ids; empty text gives [].
    Runs as one Arrow task per partition with the vocabulary shipped in the
    closure (bounded by Unicode)."""
    if on_unknown not in ("error", "drop"):
        raise ValueError("on_unknown must be 'error' or 'drop'")
    keep = [c for c in (keep if keep is not None else df.columns) if c != "ids"]
    cols = list(dict.fromkeys(keep + [text_col]))
    src = df.select(*cols)
    schema = T.StructType([src.schema[c] for c in keep] + [T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return src.mapInArrow(_encode_task(vocab.code_points, text_col, keep, on_unknown), schema)


def decode_expr(ids: Column, vocab: Vocabulary) -> Column:
    """Text of a token id list; an id below 0 or at least V raises."""
    table = F.array(*[F.lit(c) for c in vocab.chars]) if vocab.size else F.array().cast("array<string>")
    err = F.raise_error(F.concat(F.lit("token id outside the vocabulary of size "), F.lit(str(vocab.size))))
    return F.array_join(F.transform(ids, lambda i: F.coalesce(F.get(table, i), err.cast("string"))), "")


def decode_tokens(df: DataFrame, vocab: Vocabulary, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """Add `out_col`: the characters of `ids_col` concatenated."""
    return df.withColumn(out_col, decode_expr(F.col(ids_col), vocab))


def unknown_chars(texts: DataFrame, vocab_df: DataFrame, text_col: str = "text",
                  key: str = "request_id") -> DataFrame:
    """Every code point of the texts outside the vocabulary: ch, n_occurrences
    (total), n_requests (texts containing it). The vocabulary side is a
    broadcast anti join; it is bounded by Unicode."""
    chars = texts.where(F.col(text_col).isNotNull()).select(
        key, F.explode(code_points(F.col(text_col))).alias("ch"))
    missing = chars.join(F.broadcast(vocab_df.select("ch")), "ch", "left_anti")
    per_text = missing.groupBy("ch", key).agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("ch").agg(F.sum("n").cast("bigint").alias("n_occurrences"),
                                      F.count(F.lit(1)).cast("bigint").alias("n_requests"))


def document_charsets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per document: its distinct code points sorted by code point, and their number."""
    chars = F.array_sort(F.array_distinct(code_points(F.col(text_col))))
    return docs.select("doc_id", chars.alias("chars")).withColumn("n_distinct", F.size("chars").cast("int"))


def split_charsets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(split, ch) for every code point occurring in some text of the split."""
    return (docs.select("split", F.explode(F.array_distinct(code_points(F.col(text_col)))).alias("ch"))
            .distinct())


def merge_vocabs(train_chars: DataFrame, val_chars: DataFrame) -> DataFrame:
    """Union of two character sets renumbered in code-point order, with
    membership flags: ch, token_id, in_train, in_val."""
    t = train_chars.select("ch").distinct().withColumn("in_train", F.lit(True))
    v = val_chars.select("ch").distinct().withColumn("in_val", F.lit(True))
    both = t.join(v, "ch", "full_outer").select(
        "ch", F.coalesce("in_train", F.lit(False)).alias("in_train"),
        F.coalesce("in_val", F.lit(False)).alias("in_val"))
    return both.select("ch", (F.row_number().over(Window.orderBy("ch")) - 1).cast("int").alias("token_id"),
                       "in_train", "in_val")
