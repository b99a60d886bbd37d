"""Random draws and chunk reads against brute-force Python versions.

Every draw is a seeded hash of row keys, so the exact rows can be recomputed
in Python; the checks also cover the promised counts and ranges, and that the
draws do not depend on how the input is partitioned."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from plain_corpus import current_docs, joined_bytes, split_of
from charloom.functions.random import py_hash52
from charloom.operators import split as split_ops
from charloom.plans import corpus


def test_sample_splits_is_exact_and_matches_the_hash_order(spark, sf001):
    docs = current_docs(sf001)
    split = split_of(docs)
    got = corpus.sample_splits(spark, sf001).collect()
    for s, c in Counter(split.values()).items():
        k = max(1, math.floor(0.01 * c))
        mine = sorted(r.doc_id for r in got if r.split == s)
        want = sorted(d for _, d in sorted((py_hash52(42, "sample", d), d) for d in split if split[d] == s)[:k])
        assert mine == want
    assert all(split[r.doc_id] == r.split for r in got)


def test_sample_splits_ignores_partitioning(spark):
    rows = [(i * 7 + 3, "train" if i < 900 else "val") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id bigint, split string")
    a = split_ops.sample_splits(df.repartition(1), rate=0.05, seed=7).collect()
    b = split_ops.sample_splits(df.repartition(13, "doc_id"), rate=0.05, seed=7).collect()
    assert sorted(a) == sorted(b)
    assert Counter(r.split for r in a) == {"train": 45, "val": 5}


def test_sample_splits_of_tiny_splits_keeps_one(spark):
    df = spark.createDataFrame([(5, "train"), (9, "val")], "doc_id bigint, split string")
    got = split_ops.sample_splits(df, rate=0.01).collect()
    assert sorted((r.split, r.doc_id) for r in got) == [("train", 5), ("val", 9)]


def test_sample_chunks_are_uniform_draws_over_the_allowed_range(spark, sf001):
    sizes = {k: len(v) for k, v in joined_bytes(sf001).items()}
    got = corpus.sample_chunks(spark, sf001, n=50).collect()
    assert Counter(r.split for r in got) == {"train": 50, "val": 50}
    for r in got:
        top = sizes[r.split] - 32 * 128
        assert 0 <= r.byte_start <= top
        assert r.byte_start == py_hash52(42, "chunk", r.split, r.chunk_id) % (top + 1)


def test_read_chunks_equal_byte_slices_of_the_joined_corpus(spark, sf001):
    joined = joined_bytes(sf001)
    got = corpus.read_chunks(spark, sf001, n=40).collect()
    assert len(got) == 80
    for r in got:
        assert bytes(r.raw) == joined[r.split][r.byte_start: r.byte_start + 4095]


def test_read_chunks_with_short_and_empty_documents(spark):
    """Made-up documents: empty, one multi-byte character, and a chunk that
    runs past the end of the split."""
    from charloom.operators.chunks import document_offsets, read_chunks

    docs = spark.createDataFrame(
        [("train", 1, "ab"), ("train", 2, ""), ("train", 3, "é€"), ("train", 4, "xyz"), ("val", 9, "q")],
        "split string, doc_id bigint, text string")
    joined = {"train": "abé€xyz".encode(), "val": b"q"}
    reqs = spark.createDataFrame([("train", 0, 0), ("train", 1, 3), ("train", 2, 7), ("val", 0, 0)],
                                 "split string, chunk_id bigint, byte_start bigint")
    got = read_chunks(docs, document_offsets(docs), reqs, length=4).collect()
    for r in got:
        assert bytes(r.raw) == joined[r.split][r.byte_start: r.byte_start + 4]
    assert len(got) == 4


def test_sample_windows_draw_allowed_starts(spark, sf001):
    lens = {d: len(t) for d, t in current_docs(sf001)}
    got = corpus.sample_windows(spark, sf001).collect()
    eligible = {d for d, n in lens.items() if n > 129}
    assert {r.doc_id for r in got} == eligible
    assert len(got) == 32 * len(eligible)
    for r in got:
        assert 0 <= r.start <= lens[r.doc_id] - 130
        assert r.start == py_hash52(42, "window", r.doc_id, r.window_id) % (lens[r.doc_id] - 129)


def test_corpus_offsets_are_running_byte_sums(spark, sf001):
    docs = current_docs(sf001)
    split = split_of(docs)
    pos = {"train": 0, "val": 0}
    want = {}
    for d, text in docs:
        n = len(text.encode("utf-8"))
        want[d] = (split[d], pos[split[d]], n)
        pos[split[d]] += n
    got = {r.doc_id: (r.split, r.byte_offset, r.n_bytes) for r in corpus.corpus_offsets(spark, sf001).collect()}
    assert got == want


def test_ordered_prefix_with_many_buckets_matches_a_plain_running_sum(spark):
    from charloom.operators.ordering import ordered_prefix

    rows = [((i * 7919) % 10007, "a" if i % 3 else "b", i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, part string, v bigint")
    got = ordered_prefix(df, "k", ["v"], partition="part", rows_per_bucket=100).collect()
    want = {}
    for part in ("a", "b"):
        acc = 0
        for rank, (k, _, v) in enumerate(sorted(r for r in rows if r[1] == part)):
            want[k] = (rank, acc)
            acc += v
    assert {r.k: (r.rank, r.prefix_v) for r in got} == want


def test_split_threshold_is_exact_for_awkward_counts(spark):
    from charloom.operators.ordering import nth_smallest

    keys = [(i * 104729) % 1_000_003 for i in range(20_000)]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    s = sorted(keys)
    for r in (0, 12_345, 19_999):
        assert nth_smallest(df, F.col("k"), {0: r})[0] == s[r]
