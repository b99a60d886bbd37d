"""Removed words equal those of a plain search for runs of 50 words."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import word_rules

from charloom.llm.repeated_passages import OPENING, PHRASE, _occurrences, deduplicated_documents, remove_repeated_passages
from charloom.llm.texts import NOT_SPACE, Words, ngrams


def expected(rows):
    first = {}
    for i, t in rows:
        w = word_rules.spaced_words(t)
        for j in range(len(w) - 49):
            first[tuple(w[j:j + 50])] = min(i, first.get(tuple(w[j:j + 50]), i))
    out = {}
    for i, t in rows:
        w = word_rules.spaced_words(t)
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        out[i] = len(w), len(gone), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()
    return out


def test_removed_words(spark, odd_texts):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(900)}é" for _ in range(n)]
    shared = [words(n) for n in (49, 50, 51, 80, 200)]
    texts = odd_texts + [" ".join(words(rng.randrange(40)) + rng.choice(shared)[rng.randrange(3):] + words(rng.randrange(60)) + rng.choice(shared)) for _ in range(60)]
    rows = list(zip(rng.sample(range(-9, 900), len(texts)), texts))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in
           remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert got == expected(rows)


def test_repeated_ids_and_an_empty_table(spark):
    long = " ".join(f"a{i}" for i in range(60))
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (2, long + " b")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeated_passages(docs).collect()) == [("1", 0), ("1", 0), ("2", 60), ("None", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_the_automaton_locates_every_occurrence():
    phrase = [f"p{i}" for i in range(PHRASE)]
    other = phrase[:OPENING] + [f"q{i}" for i in range(PHRASE)]  # opens alike, goes on otherwise
    texts = [" ".join(["x"] * 3 + phrase + ["y"] + phrase), " ".join(other), " ".join(phrase[:-1]), " ".join(phrase)]
    words = Words(pa.array(texts), NOT_SPACE, fold=False)
    assert _occurrences(words, ngrams(words.hash, PHRASE)[3:4], np.array([3])).tolist() == [3, 4 + PHRASE, len(words.hash) - PHRASE]


def test_report(spark, tmp_path, odd_texts):
    rows = list(enumerate(odd_texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in deduplicated_documents(spark, str(tmp_path)).collect()}
    assert got == expected(rows)
