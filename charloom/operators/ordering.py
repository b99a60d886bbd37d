"""Exact global ranks and running sums without putting a table in one task.

Two needs recur: the key at a given rank (to split a corpus exactly by key
order, or to keep the k smallest hashes of a sample), and, for every row, its
rank and the running total of a measure over all rows before it in key order
(byte offsets of documents in a joined corpus, window numbers for batches).

A window with no partition, or one partitioned only by split, sorts the whole
table in one task. Instead:

* `nth_smallest` narrows a value range with histograms: each pass is one
  aggregation over the key column returning at most a few thousand bucket
  counts, and shrinks the range about 4,096 times, until the bucket holding the
  wanted rank has so few values that they are fetched and sorted directly.
  Only bounded results reach the driver.
* `ordered_prefix` cuts the key range into buckets at approximate quantiles
  (explicit cut points, so every pass sees the same buckets), totals each
  bucket, takes the running sum of that small table, broadcasts it back and
  finishes with a window inside each bucket. Buckets hold about the same
  number of rows whatever the key distribution.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTOGRAM_BUCKETS = 4096
FETCH_LIMIT = 8192
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 20_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nth_smallest(df: DataFrame, value, ranks: dict, group=None) -> dict:
    """Exact value at 0-based rank `ranks[g]` of `value` within each group g.

    `value` must be an integral column (bigint, or decimal(38,0) for composite
    keys); values are assumed distinct within a group. Groups are a small known
    set (for example the two splits). Returns {g: python int}."""
    v = _as_col(value).cast("decimal(38,0)")
    g = _as_col(group) if group is not None else F.lit(0)
    base = df.select(g.alias("g"), v.alias("v"))
    stats = {r["g"]: (int(r["lo"]), int(r["hi"]), int(r["n"]))
             for r in base.groupBy("g").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                            F.count("v").alias("n")).collect()
             if r["n"] > 0}
    state = {}
    for gv, r in ranks.items():
        if gv not in stats:
            raise ValueError(f"group {gv!r} is empty")
        lo, hi, n = stats[gv]
        if not 0 <= r < n:
            raise ValueError(f"rank {r} outside group {gv!r} of {n} values")
        state[gv] = [lo, hi, r, n]
    result = {}

    def in_range(gv, lo, hi):
        return (F.col("g") == F.lit(gv)) & F.col("v").between(F.lit(Decimal(lo)), F.lit(Decimal(hi)))

    while state:
        small = {gv: s for gv, s in state.items() if s[3] <= FETCH_LIMIT or s[0] == s[1]}
        if small:
            cond = None
            for gv, (lo, hi, _, _) in small.items():
                c = in_range(gv, lo, hi)
                cond = c if cond is None else (cond | c)
            fetched: dict = {}
            for row in base.where(cond).collect():
                fetched.setdefault(row["g"], []).append(int(row["v"]))
            for gv, (_, _, r, _) in small.items():
                result[gv] = sorted(fetched[gv])[r]
                del state[gv]
        if not state:
            break
        cond = None
        bucket = None
        for gv, (lo, hi, _, _) in state.items():
            width = max(1, -(-(hi - lo + 1) // HISTOGRAM_BUCKETS))
            b = F.expr(f"(v - ({lo}BD)) div ({width}BD)").cast("bigint")
            c = in_range(gv, lo, hi)
            cond = c if cond is None else (cond | c)
            bucket = F.when(c, b) if bucket is None else bucket.when(c, b)
        hist = (base.where(cond).groupBy("g", bucket.alias("b"))
                .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .collect())
        per_group: dict = {}
        for row in hist:
            per_group.setdefault(row["g"], []).append((row["b"], int(row["n"]), int(row["lo"]), int(row["hi"])))
        for gv, s in list(state.items()):
            r = s[2]
            for _, n, lo, hi in sorted(per_group[gv]):
                if r < n:
                    state[gv] = [lo, hi, r, n]
                    break
                r -= n
    return result


def split_threshold(df: DataFrame, key: str, n: int, fraction: float):
    """The first key of the second part when the first floor(fraction*n) rows
    by key order form the first part; None when that part is empty or all."""
    k = math.floor(n * fraction)
    if k <= 0 or k >= n:
        return None, k
    return nth_smallest(df, key, {0: k})[0], k


def ordered_prefix(df: DataFrame, key: str, values: list[str], partition: str | None = None,
                   n_rows: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `rank` (0-based, within `partition`, in `key` order) and, for each
    column v of `values`, `prefix_v`: the sum of v over the earlier rows.

    Keys must be distinct within a partition. The result keeps df's columns."""
    part = F.col(partition) if partition else F.lit(0)
    work = df.withColumn("_part", part)
    if n_rows is None:
        n_rows = work.count()
    n_buckets = max(1, min(MAX_BUCKETS, math.ceil(n_rows / rows_per_bucket)))
    if n_buckets > 1:
        from pyspark.ml.feature import Bucketizer

        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(work.approxQuantile(key, probs, 1.0 / (4 * n_buckets))))
        splits = [-math.inf, *cuts, math.inf]
        work = work.withColumn("_keyd", F.col(key).cast("double"))
        work = (Bucketizer(splits=splits, inputCol="_keyd", outputCol="_bucketd").transform(work)
                .withColumn("_bucket", F.col("_bucketd").cast("int")).drop("_keyd", "_bucketd"))
    else:
        work = work.withColumn("_bucket", F.lit(0))
    totals = work.groupBy("_part", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy("_part").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "_part", "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base_n"),
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_base_{v}") for v in values])
    # At most (partitions x buckets) rows: bounded by MAX_BUCKETS per partition.
    work = work.join(F.broadcast(bases), ["_part", "_bucket"])
    within = Window.partitionBy("_part", "_bucket").orderBy(key)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    out = work.withColumn("rank", (F.col("_base_n") + F.row_number().over(within) - 1).cast("bigint"))
    for v in values:
        out = out.withColumn(f"prefix_{v}",
                             (F.col(f"_base_{v}") + F.coalesce(F.sum(v).over(earlier), F.lit(0))).cast("bigint"))
    return out.drop("_part", "_bucket", "_base_n", *[f"_base_{v}" for v in values])
