"""Models that follow a changing corpus: contexts counted from a stream, and
checkpoints carried over to more characters."""

from __future__ import annotations

import datetime as dt

import numpy as np
from charloom.streaming.context_counts import ContextTable, stream_context_counts
from plain_corpus import current_docs
from test_contexts import plain_counts


def counted(texts, k=5):
    return {(c, n): count for (_, c, n), (count, _) in plain_counts([("", t) for t in texts], k).items() if c}


def rows(table):
    found = table.collect()
    assert len({(r.context, r.next_char) for r in found}) == len(found)
    return {(r.context, r.next_char): r.n for r in found}


def test_streamed_counts_equal_a_count_from_scratch(spark, odd):
    assert rows(stream_context_counts(spark, odd)) == counted([t for _, t in current_docs(odd)])


def test_changed_deleted_late_and_replayed_versions(spark, tmp_path):
    # Made-up versions: (doc_id, op, text, day of the version).
    day = dt.datetime(2026, 3, 1)
    batches = [[(1, "upsert", "abab", 1), (2, "upsert", "xyz", 1), (3, "upsert", None, 1)],
               [(1, "upsert", "abc", 3), (2, "delete", None, 2), (4, "upsert", "ü", 1)],
               [(1, "upsert", "late", 2), (2, "upsert", "back", 5), (2, "upsert", "back", 5), (3, "upsert", "new", 2)]]
    after = [["abab", "xyz"], ["abc", "ü"], ["abc", "ü", "back", "new"]]
    table = ContextTable(str(tmp_path), 3)
    frames = [spark.createDataFrame([(d, op, t, day + dt.timedelta(v), day + dt.timedelta(v)) for d, op, t, v in b],
                                    "doc_id long, op string, text string, updated_at timestamp, ingested_at timestamp") for b in batches]
    for i, (frame, texts) in enumerate(zip(frames, after)):
        table.handle(frame, i)
        assert rows(table.counts(spark)) == counted(texts, 3)
        table.handle(frame, i)
        assert rows(table.counts(spark)) == counted(texts, 3)
