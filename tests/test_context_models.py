"""Val losses of count models by context length, against models that score every position."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest

from charloom.plans import context_models, training
from plain_corpus import current_docs, split_of

ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0)


def windows(texts, block=128):
    for text in texts:
        for a in range(0, len(text) - block, block):
            yield text[a:a + block + 1]


def best_by_scoring(train, val, size, orders=5):
    """{order: (loss, order, alpha)} of the best smoothing, scoring each val position."""
    out = {}
    for order in range(1, orders + 1):
        pairs, totals = Counter(), Counter()
        for w in windows(train):
            for t in range(1, len(w)):
                context = w[max(0, t - order):t]
                pairs[context, w[t]] += 1
                totals[context] += 1
        scored = Counter((w[max(0, t - order):t], w[t]) for w in windows(val) for t in range(1, len(w)))
        n = sum(scored.values())
        out[order] = min((-math.fsum(m * math.log((pairs[p] + a) / (totals[p[0]] + a * size)) for p, m in scored.items()) / n, order, a)
                         for a in ALPHAS) if n else None
    return out


@pytest.fixture(scope="module")
def splits(sf0001):
    docs = current_docs(sf0001)
    split = split_of(docs)
    return [(d, t) for d, t in docs if split[d] == "train"], [t for d, t in docs if split[d] == "val"], len(set("".join(t for _, t in docs)))


def test_best_smoothing_of_each_context_length(spark, sf0001, splits):
    train, val, size = splits
    wanted = best_by_scoring([t for _, t in train], val, size)
    found = {r.context_length: r for r in context_models.select_order_by_val_loss(spark, sf0001).collect()}
    assert {o: r.alpha for o, r in found.items()} == {o: a for o, (_, _, a) in wanted.items()}
    assert all(math.isclose(found[o].val_loss, loss, rel_tol=1e-9) for o, (loss, _, _) in wanted.items())
    assert [o for o, r in found.items() if r.best] == [min(wanted.values())[1]]


def test_one_character_of_context_agrees_with_the_order1_model(spark, sf001):
    first = context_models.select_order_by_val_loss(spark, sf001).where("context_length = 1").first()
    best = training.select_alpha_by_val_loss(spark, sf001).where("best").first()
    assert first.alpha == best.alpha and math.isclose(first.val_loss, best.val_loss, rel_tol=1e-9)


def test_growing_shares_of_the_train_documents(spark, sf0001, splits):
    train, val, size = splits
    train = [t for _, t in sorted(train, key=lambda d: hashlib.md5(str(d[0]).encode()).hexdigest())]
    for r in context_models.extraction_rate_curve(spark, sf0001).collect():
        share = train[:max(1, math.floor(r.rate * len(train)))]
        loss, order, alpha = min(best_by_scoring(share, val, size).values())
        assert (r.n_docs, r.n_chars) == (len(share), sum(map(len, share)))
        assert r.n_unseen == len(set("".join(val)) - set("".join(share)))
        assert math.isclose(r.val_loss, loss, rel_tol=1e-9)
        if list(windows(share)):
            assert (r.context_length, r.alpha) == (order, alpha)
        else:
            assert (r.context_length, r.alpha) == (1, 0.01) and math.isclose(r.val_loss, math.log(size))


def test_no_val_windows_give_no_rows(spark, tmp_path):
    # Made-up feed: ten documents, the last one too short for a window.
    rows = [(i, "upsert", "ab" * (100 if i < 9 else 10), 0, 0) for i in range(10)]
    feed = spark.createDataFrame(rows, "doc_id long, op string, text string, u int, i int")
    feed.selectExpr("doc_id", "op", "text", "timestamp_seconds(u) updated_at", "timestamp_seconds(i) ingested_at").write.parquet(
        f"{tmp_path}/corpus_docs.parquet")
    assert context_models.select_order_by_val_loss(spark, str(tmp_path)).count() == 0
    assert context_models.extraction_rate_curve(spark, str(tmp_path)).count() == 0
