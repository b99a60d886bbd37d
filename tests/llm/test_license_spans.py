"""License names equal a plain search of consecutive words; notices survive small edits."""

import word_rules
from pyspark.sql import functions as F

from charloom.llm.license_spans import document_licenses, find_licenses
from charloom.llm.license_texts import PHRASES, TEXTS as LICENSES

TEXTS = ["MIT License", "the mit, LICENSE mit license", "mit x license", "GNU General Public License general public general public license",
         "Apache License apache\nlicense" * 3, "Licensed under the Apache License, Version 2.0.", "Licensed under new the Apache License, Version 2.0 é",
         "mit licenseé", "general public mit license", "license " * 500, "released under the mit license " * 40, "general general public license"]


def expected(text):
    words = word_rules.alnum_words(text)
    out = []
    for phrase, label in PHRASES.items():
        p = phrase.split(" ")
        out += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(out)


def test_names_and_notices(spark, odd_docs, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] , "doc_id long, text string, licenses string")
    for table, source in ((docs, dict(enumerate(TEXTS))), (odd_docs, {i * 3: t for i, t in enumerate(odd_texts)})):
        got = {r["doc_id"]: r for r in find_licenses(table).collect()}
        assert len(got) == len(source)
        for i, t in source.items():
            assert (got[i]["n_words"], sorted((s["first"], s["label"]) for s in got[i]["licenses"] if s["exact"])) == expected(t)
        if table is docs:
            for i in (5, 6):
                assert "apache-2.0" in {s["label"] for s in got[i]["licenses"]}


def test_repeated_rows_and_an_empty_table(spark, odd_docs):
    twice = odd_docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit("mit license").alias("text"))
    assert [len(r["licenses"]) for r in find_licenses(twice).collect()] == [1] * odd_docs.count()
    assert find_licenses(odd_docs.limit(0)).count() == 0


def test_spans_are_verified(spark):
    words = word_rules.alnum_words(LICENSES["mit-text"])
    changed = LICENSES["mit-text"].replace("AUTHORS OR COPYRIGHT HOLDERS", "UNIVERSITY").replace("free of charge, ", "")
    texts = {
        "whole": "Copyright 2020 someone " + changed,
        "half, twice": " ".join(words[:len(words) // 2] * 2),
        "stretched": " ".join(w + " so called" * (i % 3 == 2) for i, w in enumerate(words)),
        "a name, twice": "the MIT License, MIT License",
        "notice": "It was released under the MIT License.",
    }
    rows = find_licenses(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    got = {r["name"]: [(s["label"], s["first"], s["last"]) for s in r["licenses"] if not s["exact"]] for r in rows}
    assert got == {"whole": [("mit-text", 3, len(word_rules.alnum_words(changed)) + 2)], "half, twice": [], "stretched": [],
                   "a name, twice": [], "notice": [("mit-notice", 2, 6)]}


def test_report(spark, tmp_path, odd_docs, odd_texts):
    texts = odd_texts + TEXTS
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_licenses(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, places = expected(texts[r["doc_id"]])
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            n, len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
