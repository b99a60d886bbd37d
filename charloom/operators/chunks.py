"""Random byte chunks of a split's joined corpus.

The trainer reads fixed-length byte chunks at random offsets of one file made
by appending each split's documents with no separator. Here that file is never
built: each document's byte offset comes from an exact running sum, and chunk
requests are answered by a range join on 64 KiB byte buckets. The requests are
few (a parameter); each request overlaps at most length + 1 non-empty
documents, which bounds the matched pairs by requests * (length + 1). When
that bound is under BROADCAST_PAIRS the requests and the matched pairs are
broadcast, so the document table is scanned once with no shuffle of its text.
Above it both joins are shuffle joins, but texts that no request touches are
dropped before they are shuffled, as long as the touched documents' ids can be
sent to the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charloom.functions.text import n_bytes
from charloom.operators.ordering import ordered_prefix
from charloom.session import new_scratch_dir

BUCKET_BYTES = 1 << 16
CHUNK_BYTES = 32 * 128 - 1
# Largest proven bound on matched (request, document) pairs that is broadcast.
BROADCAST_PAIRS = 2_000_000
# Most ids of requested documents that are broadcast, to filter the texts.
SENT_DOCUMENTS = 5_000_000


def document_offsets(docs: DataFrame, n_rows: int | None = None) -> DataFrame:
    """(split, doc_id, byte_offset, n_bytes) of documents joined in doc_id
    order per split."""
    sizes = docs.select("split", "doc_id", n_bytes(F.col("text")).alias("n_bytes"))
    ranked = ordered_prefix(sizes, "doc_id", ["n_bytes"], partition="split", n_rows=n_rows)
    return ranked.select("split", "doc_id", F.col("prefix_n_bytes").alias("byte_offset"), "n_bytes")


def _buckets(start, length):
    return F.explode(F.sequence(F.floor(start / BUCKET_BYTES).cast("bigint"),
                                F.floor((start + length - 1) / BUCKET_BYTES).cast("bigint")))


def read_chunks(docs: DataFrame, offsets: DataFrame, requests: DataFrame, length: int = CHUNK_BYTES,
                n_requests: int | None = None) -> DataFrame:
    """(split, chunk_id, byte_start) requests -> (split, chunk_id, byte_start,
    raw): bytes [byte_start, byte_start + length) of the split's joined
    corpus, shorter only at its end. Chunks cross documents and may cut a
    multi-byte character. `n_requests` (counted when not given) decides
    whether the joins broadcast."""
    req = requests.select("split", "chunk_id", "byte_start")
    if n_requests is None:
        n_requests = req.count()
    small = n_requests * (length + 1) <= BROADCAST_PAIRS

    def bc(df):
        return F.broadcast(df) if small else df

    doc_b = offsets.where(F.col("n_bytes") > 0).select(
        "split", "doc_id", "byte_offset", "n_bytes", _buckets(F.col("byte_offset"), F.col("n_bytes")).alias("b"))
    req_b = req.select("split", "chunk_id", "byte_start", _buckets(F.col("byte_start"), F.lit(length)).alias("b"))
    lo = F.greatest(F.col("byte_start"), F.col("byte_offset"))
    hi = F.least(F.col("byte_start") + F.lit(length), F.col("byte_offset") + F.col("n_bytes"))
    pairs = (doc_b.join(bc(req_b), ["split", "b"])
             .where((lo < hi) & (F.col("b") == F.floor(lo / BUCKET_BYTES)))
             .select("split", "chunk_id", "byte_start", "doc_id", "byte_offset", lo.alias("lo"), hi.alias("hi")))
    texts = docs.select("doc_id", "text")
    if not small:
        path = new_scratch_dir(docs.sparkSession, "requested-pieces")
        pairs.write.parquet(path)
        pairs = docs.sparkSession.read.parquet(path)
        wanted = pairs.select("doc_id").distinct()
        if wanted.count() <= SENT_DOCUMENTS:
            texts = texts.join(F.broadcast(wanted), "doc_id", "left_semi")
    pieces = texts.join(bc(pairs), "doc_id").select(
        "split", "chunk_id", "byte_start", "byte_offset",
        F.substring(F.encode("text", "UTF-8"), (F.col("lo") - F.col("byte_offset") + 1).cast("int"),
                    (F.col("hi") - F.col("lo")).cast("int")).alias("piece"))
    grouped = pieces.groupBy("split", "chunk_id", "byte_start").agg(
        F.array_sort(F.collect_list(F.struct("byte_offset", "piece"))).alias("ps"))
    raw = F.aggregate("ps", F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["piece"]))
    got = grouped.select("split", "chunk_id", "byte_start", raw.alias("raw"))
    # Chunks are at most n_requests * length bytes: under the bound, ship them.
    return req.join(bc(got), ["split", "chunk_id", "byte_start"], "left").select(
        "split", "chunk_id", "byte_start", F.coalesce("raw", F.lit(b"").cast("binary")).alias("raw"))
