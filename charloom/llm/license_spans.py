"""License scan by voting on diagonals, in SQL functions only.

A text's rolling hashes of two and of three neighbouring words are joined to their
places in the templates. Places that agree on `text position - template position` lie
on one diagonal; a diagonal's votes say which words of the template stand there.
Neighbouring diagonals merge when words were put in or left out. A merged span is
verified: it must hold enough different words of the template, and not be much longer
than the template. Templates are few and fixed, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.llm.license_texts import NOTICES, PHRASES, TEXTS
from charloom.sources.tables import read_table

#: Share of a notice's or text's words that must stand in a span, which may be longer by
#: the inverse of it, and how far neighbouring diagonals may lie apart.
SHARE, DRIFT = 0.7, 4
#: Everything but digits, lower-case letters and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, ASCII capitals lowered."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.filter(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), capitals, capitals.lower()), SEPARATORS), lambda w: w != "")


def _with_grams(texts: DataFrame) -> DataFrame:
    """A row for each run of `size` two or three words: the hash `gram` and its first word `at`.
    One more row, of size 0 at -1, stands for the text itself. `words` becomes their number `n`."""
    others = [c for c in texts.columns if c != "words"]
    # Shifted copies of the words side by side: their hashes are then taken in compiled code, row by row.
    shifted = F.arrays_zip(F.concat(F.array(F.lit("")), "words"), "words", F.slice("words", 2, (1 << 31) - 1)).cast("array<struct<a:string,b:string,c:string>>")
    runs = texts.select(*others, F.size("words").alias("n"), F.posexplode(shifted).alias("i", "w")).select(
        *others, "n", (F.col("i") - 1).alias("at"), "w.*")
    grams = F.when(F.col("at") < 0, F.array(F.struct(F.lit(0).alias("size"), F.lit(0).cast("long").alias("gram")))).otherwise(F.array(
        F.struct(F.lit(2).alias("size"), F.xxhash64("a", "b").alias("gram")), F.struct(F.lit(3).alias("size"), F.xxhash64("a", "b", "c").alias("gram"))))
    return runs.select(*others, "n", "at", F.inline(grams)).where("at + size <= n")


def template_places(spark: SparkSession) -> DataFrame:
    """`gram, template, label, exact, length, size, place`: where each run of words stands in the templates.
    The row with template -1 stands for a text itself, so that one without a match is kept."""
    rows = [(label, text, True) for text, label in PHRASES.items()] + [(label, text, False) for label, text in {**NOTICES, **TEXTS}.items()]
    templates = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "template int, label string, text string, exact boolean")
    runs = _with_grams(templates.select("template", "label", "exact", words_of(F.col("text")).alias("words"))).where("size = least(n, 3)")
    return runs.select("gram", "template", "label", "exact", F.col("n").alias("length"), "size", F.col("at").alias("place")).union(
        spark.range(1).select(F.lit(0).cast("long"), F.lit(-1), F.lit(""), F.lit(False), F.lit(0), F.lit(0), F.lit(0)))


def find_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add `n_words` and `licenses`: structs of `first`, `last` (words, from 0), `label`,
    `exact` (a name, as in PHRASES) and `share` of the template found, by first word.

    Null and empty texts have no words and no licenses; repeated rows are judged row
    by row. Input columns named like a result are replaced."""
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "licenses")]
    source = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    hits = _with_grams(source).join(F.broadcast(template_places(spark)), ["gram", "size"])
    own = F.col("template") == -1
    hits = hits.select("row", F.when(own, F.col("kept")).alias("kept"), F.when(own, F.col("n")).alias("n"), "template", "label", "length", "exact", "size",
                       "place", "at", (F.col("at") - F.col("place")).alias("diagonal"))
    about = [F.first("kept", True).alias("kept"), F.first("n", True).alias("n"), *[F.first(c).alias(c) for c in ("label", "length", "exact", "size")]]
    # A diagonal has each place of the template once at most.
    votes = hits.groupBy("row", "template", "diagonal").agg(
        *about, F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max(F.col("at") + F.col("size") - 1).alias("last"))
    # Notices and texts: a diagonal joins the one before it if it lies within DRIFT.
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT) | F.lag("diagonal").over(near).isNull()
    merged = votes.withColumn("group", F.sum(apart.cast("int")).over(near)).groupBy("row", "template", "group").agg(
        *about, F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"), F.min("first").alias("first"), F.max("last").alias("last"))
    # A template's word counts once, whichever runs and diagonals it was found by.
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("size") - 1))))
    merged = merged.withColumn("share", F.when(F.col("template") >= 0, F.size(words) / F.col("length")))
    least = F.when(F.col("exact"), 1.0).otherwise(SHARE)
    found = (F.col("share") >= least) & ((F.col("last") - F.col("first") + 1) * least <= F.col("length"))
    span = F.struct(F.col("first").cast("long").alias("first"), F.col("last").cast("long").alias("last"), "label", "exact", "share")
    return merged.groupBy("row").agg(
        F.first("kept", True).alias("kept"), F.max("n").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(found, span))).alias("licenses")).select(*[F.col(f"kept.`{c}`") for c in kept], "n_words", "licenses")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every one of `documents`; the score is the share
    found of the best template."""
    found = find_licenses(read_table(spark, folder, "documents"), ["doc_id"])
    base = F.filter("licenses", lambda s: s["exact"])
    labels = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))
    starts = F.transform(base, lambda s: s["first"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"))
