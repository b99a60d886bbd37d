"""Benchmark passages found by winnowing equal a search for every run of words."""

import word_rules
from pyspark.sql import functions as F

from charloom.llm.contamination import find_benchmark_passages, hit_words


def expected(text, items):
    words = word_rules.alnum_words(text)
    hit, found = set(), set()
    for item, t in items:
        own = word_rules.alnum_words(t)
        n = min(10, len(own))
        runs = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1) if n else ():
            if tuple(words[i:i + n]) in runs:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


def items_of(texts):
    words = texts[12].split(" ")
    return [("10", " ".join(words[30:60])), ("9", "x " * 12), ("2", "WORD"), ("b", "a, b!"), ("c", ""), ("d", None),
            ("e", texts[9][5000:9000]), ("f", "same same same"), ("g", "same " * 15), ("10b", " ".join(words[35:44]))]


def test_hits_equal_a_plain_search(spark, odd_docs, odd_texts):
    items = items_of(odd_texts)
    table = spark.createDataFrame([(i, t, 1) for i, t in items] + [(None, "word", 1), ("2", "WORD", 1)],
                                  "item_id string, text string, n_words int")
    for block in (2_000_000, 300):
        got = {r["doc_id"]: (r["n_words"], r["n"], r["items"]) for r in
               find_benchmark_passages(odd_docs.withColumn("hits", F.lit(7)), table, block_windows=block)
               .withColumn("n", hit_words(F.col("hits"))).collect()}
        assert got == {i * 3: expected(t, items) for i, t in enumerate(odd_texts)}


def test_empty_tables(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(odd_docs, none).where("size(hits) > 0").count() == 0
    assert find_benchmark_passages(odd_docs.limit(0), none).count() == 0
