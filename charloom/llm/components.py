"""Connected components of a table of links, in Spark, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charloom.session import new_scratch_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node, root` for every node of the links: root is the smallest node
    reachable from it, itself included.

    Each round hangs every node's larger neighbours, then its smaller ones, under
    its smallest neighbour, until all links are stars. A node's neighbours are
    never gathered: only their minimum is, which Spark combines before the
    shuffle. Rounds grow with the logarithm of the longest path; each writes its
    links to the shared scratch folder, so an executor may be lost at any time.
    Null nodes and links of a node with itself are ignored."""
    spark = links.sparkSession
    folder = new_scratch_dir(spark, "components")

    def store(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).where("u != v").distinct()
    edges, before = store(pairs, "0")
    step = 0
    while before[0]:
        step += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select("v", "m").union(least.select("u", "m")).toDF("u", "v").where("u != v").distinct()
        edges, now = store(smaller, str(step))
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
