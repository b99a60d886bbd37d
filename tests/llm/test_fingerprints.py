"""Each text meets the right neighbour; equal texts have equal fingerprints."""

import hashlib
import random
import re

from charloom.llm import fingerprints
from charloom.llm.fingerprints import ANCHORS, alike_texts, likeness, signatures, with_next
from pyspark.sql import functions as F


def test_next_documents_and_likeness(spark, odd_docs, odd_texts, tmp_path):
    odd_docs.withColumn("next", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(((i * 3, t or "") for i, t in enumerate(odd_texts)), reverse=True)
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        k = len(t) // 3
        assert got[i]["n_chars"] == len(t)
        assert got[i]["edited_sha256"] == hashlib.sha256((t[:len(t) - k] + after[:k]).encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        a, b = set(got[i]["fingerprint"].split()), set(got[i]["edited_fingerprint"].split())
        if a and b and 0.5 < len(a) / len(b) < 2:
            assert abs(got[i]["near_edited"] - len(a & b) / len(a | b)) < 1e-9


def test_texts_that_gain_a_spot_or_grow_stay_alike(spark):
    menu = "home news sport weather travel shop contact help search login"
    long = " ".join(f"the word{i} tree{i}" for i in range(200))
    rows = [(menu, f"{menu} the river bank"), (f"{menu} the river bank", f"{menu} of sun light"), (" ".join(long.split()[:24]), long)]
    pairs = spark.createDataFrame(rows, "a string, b string").select(signatures(F.col("a")).alias("a"), signatures(F.col("b")).alias("b"))
    got = pairs.select("a", "b", likeness(F.col("a"), F.col("b")).alias("all"), likeness(F.col("a"), F.col("b"), 0.5).alias("half")).collect()
    for r in got:
        assert abs(r["all"] - len({*r["a"]} & {*r["b"]}) / len({*r["a"]} | {*r["b"]})) < 1e-9
    assert got[0]["all"] > 0.5 and got[1]["all"] > 0.5 and 0 < got[2]["all"] < 0.1
    assert [r["half"] for r in got] == [got[0]["all"], got[1]["all"], 0]


def test_equal_texts_ties_and_small_tables(spark):
    docs = spark.createDataFrame([(1, "the sun of river town"), (1, "the sun of river town"), (None, None), (2, "sun the river")], "doc_id long, text string")
    s = [r["s"] for r in docs.select("doc_id", signatures(F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert s[1] == s[2] and s[0] == []
    assert docs.select(likeness(signatures(F.col("text")), signatures(F.col("text"))).alias("x")).distinct().collect()[0]["x"] == 1.0
    assert with_next(docs, 3).count() == 4 and with_next(docs.limit(1), 3).first()["next"] is not None
    assert with_next(docs.limit(0), 3).count() == 0


def stretches(text):
    """Spots of a text in plain Python: an anchor with two content words, or with the last one."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words, found, anchor, chain = re.findall(r"[.!?\r\n]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered), set(), "", []
    common = set(ANCHORS) if any(w not in ANCHORS and w not in ".!?\r\n" for w in words) else set()
    for w in [*(w for w in words if common or w not in ".!?\r\n"), "\n"]:
        if w in common or w in ".!?\r\n":
            found |= {(anchor, *chain)} if chain else set()
            anchor, chain = (w if w in common else ""), []
        else:
            chain.append(w)
            if len(chain) == 2:
                found.add((anchor, *chain))
                chain = []
    return found


def test_signatures_are_the_spots_of_a_text(spark, odd_texts):
    texts = [*odd_texts, "The sun. Of THE river bank tall", "the of a the", "the. of", "...", "Über\rthe Baum! sun", "of"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", signatures(F.col("text")).alias("s")).collect()
    got, expected = {r["i"]: set(r["s"]) for r in rows}, [stretches(t) for t in texts]
    for i, spots in enumerate(expected):
        assert len(got[i]) == len(spots), texts[i]
        for j in range(i):
            assert len(got[i] & got[j]) == len(spots & expected[j])


def test_search_finds_every_alike_text(spark):
    rng = random.Random(3)
    bases = [[f"{rng.choice(['the', 'of', 'sun', 'and'])} w{rng.randrange(60)}" for _ in range(n)] for n in (4, 9, 30, 80)]
    texts = [None, "", "...", "the"] + [" ".join(w for w in base if rng.random() > cut) for base in bases for cut in (0, 0, .03, .06, .1, .2, .4) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("signatures", F.lit(1)).repartition(3)
    first, number = {}, {}
    for i, t in enumerate(texts):
        key = frozenset(stretches(t))
        first.setdefault(key, i)
        number[key] = number.get(key, 0) + 1
    for least in (0.5, 0.75, 1.0):
        expected = {(first[a], number[a], first[b], number[b]) for a in first for b in first if a and b and len(a & b) >= least * len(a | b)}
        got = [tuple(r)[:4] for r in alike_texts(docs, docs, least).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    assert alike_texts(docs.limit(0), docs).count() == 0 == alike_texts(docs, docs.limit(0)).count()
