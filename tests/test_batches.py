"""Random batches rebuilt in Python from their recorded chunk starts, and
transformer reports checked against each other."""

from __future__ import annotations

import math

import numpy as np

from plain_corpus import current_docs, joined_bytes
from charloom.functions.random import py_hash52
from charloom.plans import prompts, training


def test_random_batches_follow_their_chunk_starts(spark, sf001, tmp_path):
    joined = joined_bytes(sf001)
    chars = sorted({c for _, t in current_docs(sf001) for c in t})
    ids_of = {c: i for i, c in enumerate(chars)}
    rows = training.draw_random_batches(spark, sf001, str(tmp_path / "b"), n=20).collect()
    assert sorted((r.split, r.batch_id) for r in rows) == sorted((s, i) for s in ("train", "val") for i in range(20))
    for r in rows:
        size = len(joined[r.split])
        assert r.byte_start == py_hash52(42, "chunk", r.split, r.batch_id) % (size - 4096 + 1)
        text = joined[r.split][r.byte_start: r.byte_start + 4095].decode("utf-8", errors="ignore").replace("\r", "")
        ids = [ids_of[c] for c in text]
        assert len(r.starts) == len(r.x) == len(r.y) == 32
        for s, x, y in zip(r.starts, r.x, r.y):
            assert 0 <= s <= len(ids) - 130
            assert x == ids[s: s + 128] and y == ids[s + 1: s + 129]


def test_transformer_next_char_distributions_sum_to_one(spark, sf001):
    rows = prompts.next_token_probs_transformer(spark, sf001).collect()
    assert rows
    for r in rows:
        p = np.array(r.probs)
        assert len(p) == 88 and abs(p.sum() - 1.0) < 1e-9 and (p > 0).all()


def test_too_small_split_fails_naming_it(spark):
    import pytest

    from charloom.plans.corpus import draw_chunk_starts

    sizes = spark.createDataFrame([("train", 10_000), ("val", 4_000)], "split string, size bigint")
    with pytest.raises(ValueError, match="split val"):
        draw_chunk_starts(sizes)


def test_exported_batches_cap_rows_per_file(spark, sf0001, tmp_path):
    import glob
    import os

    import pyarrow.parquet as pq

    out = str(tmp_path / "wb")
    rows = training.write_batches(spark, sf0001, out, max_rows=7).collect()
    files = glob.glob(f"{out}/batches/split=*/*.parquet")
    counts = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert files and max(counts) <= 7 and sum(counts) == len(rows)
    assert {os.path.basename(os.path.dirname(f)) for f in files} == {"split=train", "split=val"}
    assert os.path.isdir(f"{out}/vocab")
