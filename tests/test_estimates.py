"""Approximate jobs against the exact answers they estimate: random-batch
loss estimates, the sampled window loss and the length quantiles."""

from __future__ import annotations

import math

from plain_corpus import current_docs, split_of
from charloom.plans import corpus, training


def _full_split_losses(spark, folder):
    return {r.group_key: r.loss for r in training.cross_entropy(spark, folder).collect()}


def test_count_model_loss_estimate_is_close_to_the_full_mean(spark, sf001):
    full = _full_split_losses(spark, sf001)
    est = {r.split: r for r in training.estimate_loss_counts(spark, sf001).collect()}
    assert set(est) == {"train", "val"}
    for split, r in est.items():
        assert r.n_tokens == 200 * 32 * 128
        assert abs(r.loss - full[split]) <= 0.03 * full[split]


def test_sampled_window_loss_is_close_to_the_full_val_loss(spark, sf001):
    full = _full_split_losses(spark, sf001)["val"]
    n_val_windows = sum(1 for r in training.next_token_windows(spark, sf001).where("split = 'val'")
                        .select("doc_id").collect())
    got = training.sampled_window_loss(spark, sf001).collect()[0]
    assert abs(got.loss - full) <= 0.02 * full
    assert abs(got.n_windows - 0.05 * n_val_windows) <= 0.2 * 0.05 * n_val_windows


def test_length_quantiles_are_within_one_percent_of_rank(spark, sf001):
    docs = current_docs(sf001)
    split = split_of(docs)
    lens = {"train": [], "val": []}
    for d, text in docs:
        lens[split[d]].append(len(text))
    for r in corpus.document_length_quantiles(spark, sf001).collect():
        s = sorted(lens[r.split])
        n = len(s)
        assert r.n_docs == n
        if r.q == 1.0:
            assert r.length_q == s[-1]
            continue
        lo = sum(1 for v in s if v < r.length_q)
        hi = sum(1 for v in s if v <= r.length_q)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.split, r.q)


def test_val_train_copies_match_a_python_count(spark, sf001):
    import duckdb

    from charloom.plans import overlap

    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{sf001}/documents.parquet') ORDER BY doc_id").fetchall()
    k = math.floor(0.9 * len(rows))
    train: dict = {}
    for _, t in rows[:k]:
        train[t] = train.get(t, 0) + 1
    want = {d: (len(t), train[t]) for d, t in rows[k:] if t in train}
    got = {r.doc_id: (r.n_chars, r.n_train_copies) for r in overlap.val_train_copies(spark, sf001).collect()}
    assert want and got == want


def test_cross_split_copies_with_a_hot_text(spark):
    from charloom.plans.overlap import cross_split_copies

    # Made-up documents: one text copied into most rows of both splits.
    rows = [("train", i, "hot" if i % 3 else f"t{i}") for i in range(300)]
    rows += [("val", 1000 + i, "hot" if i % 2 else ("t3" if i == 4 else f"v{i}")) for i in range(40)]
    rows += [("val", 2000, None), ("train", 2001, "")]
    df = spark.createDataFrame(rows, "split string, doc_id bigint, text string")
    got = {r.doc_id: r.n_train_copies for r in cross_split_copies(df).collect()}
    assert got == {**{1000 + i: 200 for i in range(40) if i % 2}, 1004: 1}
