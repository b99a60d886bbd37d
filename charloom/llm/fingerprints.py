"""Document fingerprints from spots, in SQL functions only.

Common words, sentence ends and the start of a text are anchors. The content words
behind an anchor, up to the next one, are cut into chains of two; an anchor with a
chain is a signature (a spot). A fingerprint is the set of a text's signatures.
Menus and lists have few anchors and no more chains than half their words, and an
edit changes chains only up to the next anchor.

Sets whose sizes lie too far apart can't be alike. A search therefore deals them out
by size and compares a set only with those of its own and the neighbouring sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table

#: Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "das dem den der des die ein eine für im ist mit nicht sich und von zu "
           "dans de du en est et la le les ou pour que qui sur un une "
           "con del el las los no por se su y").split()

#: What separates words, but for line ends.
BETWEEN_WORDS = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"
BEFORE_ANCHOR = rf" (?=(?:\n|{'|'.join(ANCHORS)})(?: |$))"


def signatures(text: Column) -> Column:
    """Sorted distinct signatures of a text, as numbers; only a text without words has none.

    In a text of common words alone, all words count as content."""
    capitals, ends = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".!?\r"
    lines = F.translate(F.coalesce(text.cast("string"), F.lit("")), capitals + ends, capitals.lower() + "\n" * len(ends))
    # Words and line ends, one space apart; the text's start counts as a line end.
    words = F.trim(F.regexp_replace(F.concat(F.lit("\n "), F.replace(lines, F.lit("\n"), F.lit(" \n "))), BETWEEN_WORDS, " "))

    def chains(stretches: Column) -> Column:
        filled = F.filter(F.transform(stretches, lambda s: F.split(s, " ")), lambda s: F.size(s) > 1)
        return F.flatten(F.transform(filled, lambda s: F.transform(
            F.sequence(F.lit(1), F.size(s) - 1, F.lit(2)), lambda i: F.xxhash64(s[0], s[i], F.get(s, i + 1)))))

    def found(words: Column) -> Column:
        plain = F.array(F.concat(F.lit("\n "), F.trim(F.regexp_replace(words, "[\n ]+", " "))))
        return once(chains(F.split(words, BEFORE_ANCHOR)), lambda spots: F.when(F.size(spots) > 0, spots).when(
            F.regexp_replace(words, "[\n ]+", "") != "", chains(plain)).otherwise(spots))

    # A list of one element binds its value once, however often it is used.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    return F.sort_array(F.array_distinct(once(words, found)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints. Two empty ones are alike. Sets whose
    sizes alone keep them under `least` get 0 without being compared."""
    both = F.size(F.array_intersect(a, b))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when(F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b)), 0.0)
            .otherwise(both / (F.size(a) + F.size(b) - both)))


def alike_texts(queries: DataFrame, docs: DataFrame, least: float = 0.75) -> DataFrame:
    """`query_id, n_queries, doc_id, n_docs, likeness` for the texts of `queries` and
    `docs` (both with doc_id and text) whose fingerprints are at least `least` alike.

    Texts with equal fingerprints are one row, with their smallest doc_id and their
    number. Texts without words take no part. No pair is lost: alike sets have sizes
    of one class or two neighbouring ones, and they share one of the rarest signatures,
    those that a set can't all miss and still be alike."""
    folder = new_scratch_dir(docs.sparkSession, "fingerprints")

    def sets(texts: DataFrame, name: str) -> DataFrame:
        known = texts.select("doc_id", signatures(F.col("text")).alias("signatures")).where(F.size("signatures") > 0)
        known.groupBy(F.sha2(F.array_join("signatures", ","), 256).alias("key")).agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n"), F.first("signatures").alias("signatures")).write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    def rarest(sets: DataFrame) -> DataFrame:
        ordered = sets.select("key", F.explode("signatures").alias("signature")).join(spread, "signature", "left").groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("spread", F.lit(0)).alias("spread"), "signature"))).alias("by_spread"))
        n = F.size("by_spread")
        # Rounding may only widen classes and lengthen the part that is looked up.
        return ordered.select("key", F.floor(F.log(n) / (-math.log(least) + 1e-9)).alias("size_class") if least < 1 else n.alias("size_class"),
                              F.explode(F.slice("by_spread", F.lit(1), n - F.ceil(n * least - 1e-9).cast("int") + 1)["signature"]).alias("signature"))

    asked, held = sets(queries, "queries"), sets(docs, "docs")
    spread = held.select(F.explode("signatures").alias("signature")).groupBy("signature").agg(F.count("*").alias("spread"))
    near = rarest(asked).select(F.col("key").alias("query"), "signature", F.explode(F.array(*[F.col("size_class") + i for i in (-1, 0, 1)])).alias("size_class"))
    pairs = near.join(rarest(held), ["size_class", "signature"]).select("query", "key").distinct()
    a, b = (side.select(F.col("key").alias(key), F.col("id").alias(i), F.col("n").alias(n), F.col("signatures").alias(s))
            for side, key, i, n, s in ((asked, "query", "query_id", "n_queries", "a"), (held, "key", "doc_id", "n_docs", "b")))
    return pairs.join(a, "query").join(b, "key").select("query_id", "n_queries", "doc_id", "n_docs", likeness(F.col("a"), F.col("b"), least).alias("likeness")).where(
        F.col("likeness") >= least)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """`doc_id, text, next`: each text with that of the next smaller doc_id, the last with the first one's.

    Documents are dealt out by ranges of ids; a range also gets the first document
    of the next one, so no window covers more than a range. Null ids come last; rows
    with equal ids are ordered by a hash of their texts."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.select(F.percentile_approx(order, [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    ranged = docs.withColumn("key", order).withColumn("part", F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= F.col("key"))))
    heads = {r["part"]: r["head"] for r in ranged.groupBy("part").agg(F.max("key").alias("head")).collect()}  # one per range
    down = sorted(heads, reverse=True)
    before = {heads[p]: down[i - 1] for i, p in enumerate(down)}
    guest = F.create_map(*[F.lit(x).cast("long" if i % 2 == 0 else "int") for pair in before.items() for i, x in enumerate(pair)]) if before else None
    also = F.try_element_at(guest, F.col("key")) if before else F.lit(None).cast("int")
    dealt = ranged.select("doc_id", "text", "key", F.explode(F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(also.alias("part"), F.lit(True).alias("guest")))).alias("at"))
    dealt = dealt.where("at.part is not null").select("doc_id", "text", "key", "at.*")
    inside = Window.partitionBy("part").orderBy("guest", F.desc("key"), F.xxhash64("text"))
    return dealt.withColumn("next", F.lead("text").over(inside)).withColumn("signatures", signatures(F.col("text"))).withColumn(
        "next_signatures", F.lead("signatures").over(inside)).where("not guest").drop("key", "part", "guest")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of `documents`, and how much they resemble those of an edited
    text (its last third replaced by the start of the next document) and of the next document."""
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    docs = with_next(read_table(spark, folder, "documents"), max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    edited = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next", F.lit(1), third)))
    edited = edited.withColumn("edited_signatures", signatures(F.col("edited")))
    written = lambda s: F.array_join(F.transform(s, lambda x: F.lower(F.hex(x))), " ")
    return edited.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), written("signatures").alias("fingerprint"),
                         written("edited_signatures").alias("edited_fingerprint"), likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                         likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
