"""The document change feed (corpus_docs) and its current state.

The feed delivers versions of documents: re-deliveries, later edits, deletes
(op 'delete' or null text) and late arrivals. The current corpus keeps, per
doc_id, the version with the greatest updated_at, ties broken by the greatest
ingested_at; rows equal in both are copies. A winning delete removes the
document. Because the winner is a maximum, the result does not depend on
arrival order or batching, and merging the same rows twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ("doc_id", "shard_path", "position", "lang", "text", "op", "updated_at", "ingested_at")


def latest_versions(feed: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Per doc_id the winning row (deletes still included), carrying `columns`.

    One hash aggregation keyed by doc_id with max_by: partial aggregation
    keeps only the newest version per key on the map side, so repeats and
    re-deliveries are dropped before the shuffle. Only the requested payload
    columns travel through the shuffle."""
    payload = [c for c in columns if c != "doc_id"]
    needed = sorted(set(payload) | {"op", "text", "updated_at", "ingested_at"})
    order_key = F.struct(F.col("updated_at"), F.col("ingested_at"))
    winner = F.max_by(F.struct(*[F.col(c) for c in needed]), order_key).alias("w")
    agg = feed.select("doc_id", *needed).groupBy("doc_id").agg(winner)
    return agg.select("doc_id", *[F.col("w")[c].alias(c) for c in needed])


def current_documents(feed: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """The current corpus: one row per live doc_id with `columns` of its winner.

    A doc_id whose winning row is a delete or has null text is absent. Text is
    kept exactly as stored."""
    latest = latest_versions(feed, ["doc_id", *columns])
    live = latest.where((F.col("op") != F.lit("delete")) & F.col("text").isNotNull())
    return live.select("doc_id", *[c for c in columns if c != "doc_id"])
