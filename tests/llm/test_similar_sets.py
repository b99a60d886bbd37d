"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import word_rules
from pyspark.sql import functions as F

from charloom.llm.components import connected_components
from charloom.llm.similar_sets import PACKED, _group_sets, _openings, _packer, similar_groups


def expected(texts):
    sets = {}
    for i, t in texts:
        w = word_rules.spaced_words(t, fold=True)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(999)) if rng.random() < share else w for w in words)


def test_groups_equal_all_pairs(spark, odd_texts):
    rng = random.Random(7)
    texts = list(odd_texts)
    for size, copies, share in ((150, 400, 0.03), (40, 60, 0.05), (500, 30, 0.04), (12, 40, 0.1)):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [edited(rng, words, rng.random() * share * 2) for _ in range(copies)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} " + " ".join(f"q{rng.randrange(9000)}" for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("bucket", F.lit("x"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == expected(rows)


def near_copies(spark, n, size=100):
    """Made-up sets of the shared shingles 0 to size - 1, of which each but the first lacks a few."""
    rng = random.Random(3)
    rows = [(k, size, sorted(set(range(size)) - set(rng.sample(range(size - 1), 10 if k else 0)))) for k in range(n)]
    return spark.createDataFrame(rows, "set_key long, n_shingles int, shared array<long>")


def test_near_copies_of_one_set_do_not_look_for_each_other(spark):
    sets = _group_sets(near_copies(spark, 1200)).localCheckpoint()
    assert sets.select("group_id").distinct().count() > 3
    assert sets.where("hub = 0").count() == 1200
    assert _openings(sets).count() == 0


def test_groups_of_a_large_family_equal_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(90)]
    texts = [" ".join(words)] + [edited(rng, words[:rng.randrange(70, 91)], rng.random() * 0.07) for _ in range(700)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == expected(rows)
    assert len({c for _, c in got.values()}) > 50


def test_documents_of_many_small_partitions_spread_over_the_hash_ranges(spark):
    docs = spark.range(64, numPartitions=64).select("id", F.concat(F.lit("some words of text "), "id"))
    chunks = docs.mapInArrow(_packer(8), PACKED).where("info is not null").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in chunks) == 64 and max(r["count"] for r in chunks) <= 5


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "A B"), (None, None), (4, "")], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in similar_groups(docs).collect())))
    assert got == sorted(map(str, [(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 0, None), (4, 0, 4)]))
    assert similar_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (None, 3), (300, 160)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 300: 100, 7: 7, **{i: 7 for i in range(200, 300)}}
