"""Exact splits and samples by key order.

The first floor(fraction * n) documents by key are 'train', the rest 'val';
floor is taken of the binary floating-point product, so n = 1 puts the only
document in 'val'. The split is a key threshold, so no row is ranked: one
aggregation finds n, a few bounded histogram passes find the threshold key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charloom.functions.random import DEFAULT_SEED
from charloom.operators.ordering import nth_smallest, split_threshold


def split_column(threshold, n_train: int, n: int, key: str = "doc_id") -> Column:
    """The split label as an expression of the key."""
    if threshold is None:
        return F.lit("train" if (n > 0 and n_train >= n) else "val")
    return F.when(F.col(key) < F.lit(threshold), F.lit("train")).otherwise(F.lit("val"))


def split_corpus(docs: DataFrame, key: str = "doc_id", train_fraction: float = 0.9,
                 n: int | None = None) -> DataFrame:
    """Add `split`: 'train' for the first floor(train_fraction*n) keys, else 'val'.

    Keys must be distinct. Cache `docs` first when it is expensive to compute:
    the threshold search reads the key column a few times."""
    if n is None:
        n = docs.count()
    threshold, k = split_threshold(docs, key, n, train_fraction)
    return docs.withColumn("split", split_column(threshold, k, n, key))


def sample_splits(docs: DataFrame, key: str = "doc_id", rate: float = 0.01,
                  seed: int = DEFAULT_SEED, split_col: str = "split") -> DataFrame:
    """Per split of c rows, exactly max(1, floor(rate*c)) distinct rows, each
    set equally likely, without replacement; an empty split gives none.

    Rows are ordered by a seeded hash of the key (ties by key) and the first k
    are kept; the k-th smallest hash is found by histogram narrowing, so the
    draw is a filter and never a global sort. The same seed draws the same rows
    under any partitioning."""
    # One decimal value orders by (hash, key): hash * 2^64 + (key + 2^63).
    composite = F.expr(
        f"cast({_hash_sql(seed, key)} as decimal(38,0)) * 18446744073709551616BD"
        f" + (cast({key} as decimal(38,0)) + 9223372036854775808BD)")
    counts = {r[split_col]: r["count"] for r in docs.groupBy(split_col).count().collect()}
    ranks = {s: max(1, math.floor(rate * c)) - 1 for s, c in counts.items() if c > 0}
    if not ranks:
        return docs.where(F.lit(False))
    cut = nth_smallest(docs, composite, ranks, group=F.col(split_col))
    cond = None
    for s, v in cut.items():
        c = (F.col(split_col) == F.lit(s)) & (composite <= F.lit(_dec(v)))
        cond = c if cond is None else (cond | c)
    return docs.where(cond)


def _dec(v: int):
    from decimal import Decimal

    return Decimal(v)


def _hash_sql(seed: int, key: str) -> str:
    """SQL text of charloom.functions.random.hash52(seed, 'sample', key)."""
    return f"cast(conv(substring(md5(concat_ws(':', '{seed}', 'sample', cast({key} as string))), 1, 13), 16, 10) as bigint)"
