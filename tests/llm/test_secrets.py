"""Secrets by pattern equal the plain patterns; the field finds others like them."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from charloom.llm import secrets

RULES = [("assign", r"""(?a:(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)))""", 2, 12),
         ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]


def expected(text):
    return sorted((m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(RULES) for m in re.finditer(p, text or "") if len(m[g]) >= n)


# All credentials here are made up for the test.
def made_up(rng):
    return "".join(rng.choice("0123456789abcdef") for _ in range(40))


def texts(rng, n=300):
    words = "the of and river sun = : tree 12 2024-01-02 é 日本 call(x)".split(" ")
    line = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(3, 30)))
    forms = ["token = \"{}\"", "Secret:{}", "api_key='{}'", "PASSWORD = {}.", "AKIA{}", "{}"]
    return [f"{line()} {rng.choice(forms).format(rng.choice([made_up(rng), made_up(rng)[:rng.randrange(8, 20)].upper(), '1234']))} {line()}" for _ in range(n)]


def test_patterns_and_odd_texts(spark, odd_docs, odd_texts):
    rng = random.Random(3)
    made = texts(rng) + ["token=token=abcdefghijkl", "toKen = abcdefghijklm", "f" * 5000, "AKIAAKIA" + "A" * 20, "secret:" + "x1" * 40000, None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(made)], "doc_id long, text string, secrets int")
    field = secrets.fit_on_sample(docs)
    for table, source in ((docs, dict(enumerate(made))), (odd_docs, {i * 3: t for i, t in enumerate(odd_texts)})):
        got = secrets.find_secrets(table, field).collect()
        assert len(got) == len(source)
        for r in got:
            assert [(s["start"], secrets.KINDS.index(s["kind"]), s["end"]) for s in r["secrets"] if s["kind"] != "field"] == expected(source[r["doc_id"]])
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, field).collect()}
    assert clean[len(made) - 1] is None and not any(expected(t) for t in clean.values())


def fitted(made):
    return secrets.fit([e for found in secrets.examples_of(pa.array(made)) for e in found])


def test_field_finds_secrets_behind_names_that_no_pattern_lists():
    rng = random.Random(5)
    field = fitted(texts(rng, 400))
    hits = wrong = 0
    for _ in range(100):
        value = made_up(rng).upper()
        text = f"the river credential = \"{value}\" of the tree on 2024-01-02T10:20"
        spans = field.spans(pa.array([text]))[0]
        hits += any(value in text[a:b] for a, b in spans)
        wrong += sum(value not in text[a:b] for a, b in spans)
    assert hits >= 80 and wrong <= 10


def test_field_finds_secrets_without_digits():
    rng = random.Random(6)
    # Made-up pass phrases.
    phrase = lambda: "-".join(rng.choice(["correct", "horse", "battery", "staple", "lemon", "window"]) for _ in range(4))
    line = lambda: " ".join(rng.choice(["the", "river", "international", "tree", "="]) for _ in range(12))
    field = fitted([f"{line()} secret = \"{phrase()}\" {line()}" for _ in range(300)])
    value = "correct-horse-battery-staple"
    text = f"the river credential = \"{value}\" of the tree"
    assert [text[a:b] for a, b in field.spans(pa.array([text]))[0]] == [value]


def test_field_finds_short_secrets_and_symbols():
    field = fitted(texts(random.Random(7), 600))
    # Made-up pass words, far from any long run.
    values = ["Zk29fLq81mXv77ab", "p@ss!w0rd#9x", "Tr0ub4dor&3zz", "x9$Kq2!mW7"]
    made = [f"é the river of trees credential = \"{v}\" and the sun" for v in values]
    found = [[t[a:b] for a, b in spans] for t, spans in zip(made, field.spans(pa.array(made)))]
    assert found == [[v] for v in values]
    assert field.spans(pa.array(["the river = \"tree\" of 2024-01-02 and 日本 call(x) : the sun"])) == [[]]


def test_blocks_and_neighbouring_texts_change_no_tags():
    rng = random.Random(9)
    made = texts(rng, 300)
    field = fitted(made)
    alone = [field.spans(pa.array([t]))[0] for t in made]
    assert field.spans(pa.array(made)) == alone and any(alone)


def test_share_of_a_very_large_table(spark):
    ids = spark.range(200_000)
    assert 0 < ids.where(secrets.smallest(1e-4, "id")).count() < 60
    assert ids.where(secrets.smallest(1.0, "id")).count() == 200_000 == ids.where(secrets.smallest(7.5, "id")).count()
    # A sample of 20,000 of 10**11 rows: the threshold still lies above the smallest hash.
    above = F.lit(-(1 << 63) + (1 << 64) // 10**8)
    assert spark.range(1).where(above <= F.lit(int(2e-7 * (1 << 64)) - (1 << 63))).count() == 1


def test_nothing_to_learn_from(spark, odd_docs):
    assert secrets.fit([]) is None
    assert secrets.fit_on_sample(odd_docs.limit(0)) is None
    assert secrets.find_secrets(odd_docs.limit(0), None).count() == 0


def test_report(spark, tmp_path):
    made = texts(random.Random(8), 50)
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in secrets.document_secrets(spark, str(tmp_path)).collect():
        spans = expected(made[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        line = ",".join(f"{RULES[k][0]}:{a}:{b}" for a, k, b in spans)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        assert set(line.split(",")) <= set(r["spans"].split(","))
