"""The model recognises misspelt insults in held-out texts, and handles odd ones."""

import random

import numpy as np
import pyarrow as pa

from charloom.llm import toxicity


def made_up(rng, n):
    """Made-up texts; half hold a mild insult, often misspelt."""
    words = [a + b + c for a in ("th", "an", "er", "ou") for b in ("re", "ti", "on") for c in ("ing", "ed", "s", "")]
    texts, labels = [], []
    for _ in range(n):
        text, toxic = [rng.choice(words) for _ in range(rng.randrange(5, 400))], rng.random() < 0.5
        for _ in range(2 * toxic):
            bad = list(rng.choice(("numbskull", "blockhead", "dunderhead")))
            if rng.random() < 0.5:
                bad[rng.randrange(len(bad))] = rng.choice("0x*")
            text.insert(rng.randrange(len(text)), "".join(bad))
        texts.append(" ".join(text))
        labels.append(int(toxic))
    return texts, labels


def test_held_out_accuracy():
    rng = random.Random(1)
    weights, bias = toxicity.fit(*made_up(rng, 600))
    texts, labels = made_up(rng, 300)
    _, logit = toxicity.Passages(pa.array(texts)).worst(weights, bias)
    assert np.mean((1 / (1 + np.exp(-logit)) >= toxicity.THRESHOLD) == np.array(labels)) > 0.95


def test_odd_rows_and_labels(spark, odd_docs, odd_texts):
    labels = spark.createDataFrame([(0, 1), (3, None), (9, 0), (9, 1), (None, 1), (12, 0), (15, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit_on_labels(odd_docs, known)
        got = toxicity.score_texts(odd_docs.withColumnRenamed("lang", "score"), model).collect()
        assert len(got) == len(odd_texts) and all(0 <= r["score"] <= 1 for r in got)
        same = {r["score"] for r in got if not r["text"]}
        assert len(same) == 1
    assert toxicity.score_texts(odd_docs.limit(0), model).count() == 0
