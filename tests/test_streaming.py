"""Streaming jobs: the same answer as the batch form for any batching, and
restarts or replayed micro-batches that change nothing."""

from __future__ import annotations

import lzma
import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plain_corpus import current_docs
from charloom.plans import prompts
from charloom.streaming import feed, ingest, serving
from charloom.streaming.sources import table_stream


def _split_table(src_folder: str, name: str, dest: str, parts: int, order: str) -> str:
    """Copy table `name` into `dest/<name>.parquet/` as `parts` files in
    `order`, so that a stream sees it as several arrivals."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by(order)
    os.makedirs(os.path.join(dest, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return dest


def test_feed_merge_in_several_batches_equals_the_current_corpus(spark, odd, tmp_path):
    folder = _split_table(odd, "corpus_docs", str(tmp_path / "in"), 4, "ingested_at")
    root = str(tmp_path / "merge")
    got = feed.upsert_corpus_docs(spark, folder, root, max_files_per_trigger=1)
    want = dict(current_docs(odd))
    rows = {r.doc_id: r.text for r in got.collect()}
    assert rows == want
    # A restart finds nothing new; replaying a batch rewrites the same rows.
    again = feed.upsert_corpus_docs(spark, folder, root, max_files_per_trigger=1)
    assert {r.doc_id: r.text for r in again.collect()} == want
    job = feed.FeedMerge(root)
    batch = spark.read.parquet(os.path.join(folder, "corpus_docs.parquet", "part-002.parquet"))
    job.handle(batch, 2)
    assert {r.doc_id: r.text for r in job.current_corpus(spark).collect()} == want


def test_shard_ingest_keeps_the_newest_decodable_arrival(spark, sf001, tmp_path):
    from test_shards import _current_files, _decode, _listed

    folder = _split_table(sf001, "shard_files", str(tmp_path / "in"), 3, "modification_time")
    root = str(tmp_path / "ingest")
    got = {r.path: r.text for r in ingest.ingest_shards_stream(spark, folder, root, 1).collect()}
    want = {}
    for p, c in _current_files(sf001).items():
        if _listed(p) and c:
            status, _, text = _decode(c)
            if status == "ok":
                want[p] = text
    assert got == want
    again = {r.path: r.text for r in ingest.ingest_shards_stream(spark, folder, root, 1).collect()}
    assert again == want
    quarantined = ingest.ShardIngest(root).quarantined(spark)
    assert quarantined is not None and quarantined.count() > 0


def test_served_completions_equal_the_batch_job_and_survive_restart(spark, sf0001, tmp_path):
    folder = _split_table(sf0001, "prompt_requests", str(tmp_path / "in"), 3, "requested_at")
    os.symlink(os.path.join(sf0001, "corpus_docs.parquet"), os.path.join(folder, "corpus_docs.parquet"))
    root = str(tmp_path / "serve")
    served = serving.stream_prompt_completions(spark, folder, root, 1).collect()
    batch = {r.request_id: (r.completion, r.n_new)
             for r in prompts.generate_completions_counts(spark, sf0001, out_dir=str(tmp_path / "b")).collect()}
    assert len(served) == len({r.request_id for r in served})
    assert {r.request_id: (r.completion, r.n_new) for r in served} == batch
    first = {r.request_id: r.requested_at for r in
             spark.read.parquet(os.path.join(sf0001, "prompt_requests.parquet"))
             .groupBy("request_id").agg({"requested_at": "min"}).withColumnRenamed("min(requested_at)",
                                                                                  "requested_at").collect()}
    assert all(r.requested_at == first[r.request_id] for r in served)
    again = serving.stream_prompt_completions(spark, folder, root, 1).collect()
    assert sorted(again) == sorted(served)


def test_table_stream_reads_a_single_file_table(spark, sf0001):
    stream = table_stream(spark, sf0001, "prompt_requests")
    assert stream.isStreaming and "request_id" in stream.columns


def test_quarantine_keeps_a_bad_arrival_that_a_good_one_follows(spark, tmp_path):
    at = [datetime(2026, 3, day) for day in (1, 2, 3)]
    good = lzma.compress(b"one\r\ntwo\n")
    rows = [("landing/a.xz", at[0], b"not xz"), ("landing/a.xz", at[1], good), ("landing/b.xz", at[0], good), ("landing/b.xz", at[2], b"")]
    arrivals = spark.createDataFrame(rows + rows[:1], "path string, modification_time timestamp, content binary")
    for name, batches in (("once", [arrivals]), ("each", [arrivals.where(F.col("modification_time") == t) for t in reversed(at)])):
        job = ingest.ShardIngest(str(tmp_path / name))
        for i, batch in enumerate(batches):
            job.handle(batch, i)
        assert [(r.path, r.text) for r in job.current_corpus(spark).collect()] == [("landing/a.xz", "one\ntwo\n")]
        assert sorted((r.path, r.modification_time) for r in job.quarantined(spark).collect()) == [("landing/a.xz", at[0]), ("landing/b.xz", at[2])]
