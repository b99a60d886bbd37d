"""Chunks read from a stored corpus, against slices of the joined bytes."""

from __future__ import annotations

import random

import pytest

from charloom.operators import chunks
from charloom.sources import corpus_store


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A store of many small files, and each split's joined bytes."""
    rng = random.Random(2)
    docs = [(("train", "val")[i > 170], i, "".join(rng.choice("abü日 \n") for _ in range(rng.choice([0, 1, 40, 900])))) for i in range(200)]
    path = str(tmp_path_factory.mktemp("store"))
    table = spark.createDataFrame(docs, "split string, doc_id long, text string").repartition(5)
    corpus_store.write_corpus_store(table, path, file_bytes=4000)
    return path, table, {s: "".join(t for split, _, t in docs if split == s).encode() for s in ("train", "val")}


def requests(spark, rows):
    return spark.createDataFrame([(s, i, at) for i, (s, at) in enumerate(rows)], "split string, chunk_id long, byte_start long")


def test_chunks_come_from_the_files_they_touch(spark, store):
    path, _, joined = store
    rng = random.Random(3)
    rows = [(s, rng.randrange(len(joined[s]))) for s in ("train", "val") for _ in range(40)] + [("val", 0), ("train", len(joined["train"]) - 1)]
    found = corpus_store.read_stored_chunks(spark, path, requests(spark, rows), 700).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.split, r.byte_start) == rows[r.chunk_id]
        assert bytes(r.raw) == joined[r.split][r.byte_start:r.byte_start + 700]


def test_one_chunk_opens_few_files(spark, store):
    path, _, joined = store
    every = len(spark.read.parquet(f"{path}/documents").inputFiles())
    assert every > 10
    assert len(corpus_store.touched_files(spark, path, requests(spark, [("train", 9000)]), 700)) <= 2
    assert len(corpus_store.touched_files(spark, path, requests(spark, [("train", 0)]), len(joined["train"]))) >= every - 3
    assert corpus_store.touched_files(spark, path, requests(spark, []), 700) == []
    assert {r.split: r.size for r in corpus_store.split_bytes(spark, path).collect()} == {s: len(b) for s, b in joined.items()}


@pytest.mark.parametrize("sent", [chunks.SENT_DOCUMENTS, 0])
def test_many_requests_shuffle_only_requested_texts(spark, store, monkeypatch, sent):
    _, table, joined = store
    monkeypatch.setattr(chunks, "BROADCAST_PAIRS", 0)
    monkeypatch.setattr(chunks, "SENT_DOCUMENTS", sent)
    rows = [("train", at) for at in range(0, 30000, 3000)]
    found = chunks.read_chunks(table, chunks.document_offsets(table), requests(spark, rows), 50)
    assert {r.chunk_id: bytes(r.raw) for r in found.collect()} == {i: joined[s][at:at + 50] for i, (s, at) in enumerate(rows)}
    assert ("LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()) == (sent > 0)
