"""Jobs over the current corpus of the corpus_docs change feed: splits,
samples, vocabularies, character statistics and size reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.functions.random import DEFAULT_SEED, uniform_int
from charloom.functions.text import code_points, lang_key, n_bytes, n_chars, normalize_newlines
from charloom.operators import split as split_ops
from charloom.operators import vocab as vocab_ops
from charloom.operators.ordering import ordered_prefix
from charloom.operators.sequences import BATCH_SIZE, BLOCK_SIZE
from charloom.plans.prepare import current_corpus, prepare, prepared_corpus
from charloom.sources.feed import FEED_COLUMNS, current_documents
from charloom.sources.tables import read_table
from charloom.sources.vocab_files import load_vocabulary


def split_corpus(spark: SparkSession, folder: str, train_fraction: float = 0.9) -> DataFrame:
    """doc_id, split: the first floor(train_fraction * n) current documents by
    doc_id are 'train', the rest 'val'."""
    corpus = prepare(current_corpus(spark, folder, ()), train_fraction, with_vocab=False)
    return corpus.docs.select("doc_id", "split")


def build_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """ch, token_id: the distinct code points of all current texts, ids dense
    in code-point order."""
    return vocab_ops.build_vocab(current_corpus(spark, folder))


def document_charsets(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, chars (distinct code points, sorted), n_distinct."""
    return vocab_ops.document_charsets(current_corpus(spark, folder))


def split_charsets(spark: SparkSession, folder: str) -> DataFrame:
    """split, ch for every code point occurring in some text of the split."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    return vocab_ops.split_charsets(corpus.docs)


def corpus_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: n_docs, n_bytes, n_chars, n_distinct (code points), n_empty."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    docs = corpus.docs
    sizes = docs.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(n_bytes(F.col("text"))).cast("bigint").alias("n_bytes"),
        F.sum(n_chars(F.col("text"))).cast("bigint").alias("n_chars"),
        F.sum(F.when(F.col("text") == "", 1).otherwise(0)).cast("bigint").alias("n_empty"))
    distinct = vocab_ops.split_charsets(docs).groupBy("split").agg(
        F.count(F.lit(1)).cast("int").alias("n_distinct"))
    return sizes.join(distinct, "split", "left").select(
        "split", "n_docs", "n_bytes", "n_chars", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        "n_empty")


def _char_counts(docs: DataFrame) -> DataFrame:
    """(split, doc_id, ch, n): occurrences of each code point per document;
    the per-document partial aggregation runs before any shuffle."""
    return (docs.select("split", "doc_id", F.explode(code_points(F.col("text"))).alias("ch"))
            .groupBy("split", "doc_id", "ch").agg(F.count(F.lit(1)).alias("n")))


def char_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per (split, ch): n occurrences, n_docs containing it, share of the
    split's characters."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    per = _char_counts(corpus.docs).groupBy("split", "ch").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return per.withColumn("share", F.col("n") / total)


def val_only_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Code points of val texts that no train text holds: ch, n, n_docs."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    counts = _char_counts(corpus.docs)
    train = counts.where(F.col("split") == "train").select("ch").distinct()
    val = counts.where(F.col("split") == "val").groupBy("ch").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    return val.join(F.broadcast(train), "ch", "left_anti")


def shard_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source shard of the current corpus: n_docs, n_chars, max_chars,
    n_empty and share of all current documents. One shard may hold a large
    share of rows; partial aggregation absorbs that before the shuffle."""
    docs = current_corpus(spark, folder, ("shard_path", "text"))
    per = docs.groupBy("shard_path").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(n_chars(F.col("text"))).cast("bigint").alias("n_chars"),
        F.max(n_chars(F.col("text"))).cast("bigint").alias("max_chars"),
        F.sum(F.when(F.col("text") == "", 1).otherwise(0)).cast("bigint").alias("n_empty"))
    return per.withColumn("share", F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy()))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of version time over distinct feed rows: n_rows, n_late
    (lag above 24 hours), max_lag_hours, n_deletes."""
    feed = read_table(spark, folder, "corpus_docs").select("doc_id", "updated_at", "ingested_at", "op")
    rows = feed.dropDuplicates(["doc_id", "updated_at", "ingested_at"])
    lag_h = (F.unix_micros("ingested_at") - F.unix_micros("updated_at")) / F.lit(3.6e9)
    # Days since the epoch, so that the session's time zone doesn't matter.
    day = F.date_from_unix_date(F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)).cast("int"))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(lag_h > 24, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max(lag_h).alias("max_lag_hours"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).cast("bigint").alias("n_deletes"))


def normalize_newlines_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with CRLF and lone CR turned into LF: doc_id,
    updated_at, ingested_at, text (null stays null)."""
    feed = read_table(spark, folder, "corpus_docs")
    return feed.select("doc_id", "updated_at", "ingested_at", normalize_newlines(F.col("text")).alias("text"))


def filter_short(spark: SparkSession, folder: str, block: int = BLOCK_SIZE, on_short: str = "error") -> DataFrame:
    """doc_id, n_chars of current documents longer than block + 1 code points.
    With on_short='error' the job fails when any document is short."""
    docs = current_corpus(spark, folder).select("doc_id", n_chars(F.col("text")).alias("n_chars"))
    short = F.col("n_chars") <= block + 1
    if on_short == "error":
        n_short = docs.where(short).count()
        if n_short:
            raise ValueError(f"{n_short} sequences have at most {block + 1} characters")
    elif on_short != "drop":
        raise ValueError("on_short must be 'error' or 'drop'")
    return docs.where(~short)


def truncate_tokens(spark: SparkSession, folder: str, n: int = BLOCK_SIZE, side: str = "last") -> DataFrame:
    """doc_id, ids: the last (or first) min(n, L) ids of each current text
    under the vocabulary of all current texts."""
    corpus = prepared_corpus(spark, folder)
    enc = vocab_ops.encode_text(corpus.docs.select("doc_id", "text"), corpus.vocab, keep=["doc_id"])
    ids = F.col("ids")
    if side == "last":
        cut = F.slice(ids, F.greatest(F.size(ids) - F.lit(n) + 1, F.lit(1)), n)
    elif side == "first":
        cut = F.slice(ids, 1, n)
    else:
        raise ValueError("side must be 'last' or 'first'")
    return enc.select("doc_id", cut.alias("ids"))


def decode_tokens(spark: SparkSession, folder: str, preview: int | None = None) -> DataFrame:
    """doc_id, text: each current text encoded with the vocabulary of all
    current texts and decoded again, whole; an id outside the vocabulary
    fails. `preview` decodes only each text's first ids instead."""
    corpus = prepared_corpus(spark, folder)
    enc = vocab_ops.encode_text(corpus.docs.select("doc_id", "text"), corpus.vocab, keep=["doc_id"])
    ids = F.col("ids") if preview is None else F.slice("ids", 1, preview)
    return vocab_ops.decode_tokens(enc.select("doc_id", ids.alias("ids")), corpus.vocab).select("doc_id", "text")


def encode_text(spark: SparkSession, folder: str, vocab_path: str = "vocab/run_a.txt",
                on_unknown: str = "error") -> DataFrame:
    """doc_id, ids of current texts under a stored vocabulary; unknown
    characters fail the job, or are dropped with on_unknown='drop'."""
    vocab = load_vocabulary(spark, folder, vocab_path)
    docs = current_corpus(spark, folder)
    return vocab_ops.encode_text(docs, vocab, on_unknown=on_unknown, keep=["doc_id"])


def encode_known_text(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, ids of current texts, without the characters that the stored vocabulary lacks."""
    return encode_text(spark, folder, on_unknown="drop")


def encoding_roundtrip_check(spark: SparkSession, folder: str, vocab_path: str = "vocab/run_a.txt") -> DataFrame:
    """doc_id, n_chars, n_unknown, roundtrip_ok: each text encoded (unknown
    characters dropped) and decoded again must give the text back."""
    vocab = load_vocabulary(spark, folder, vocab_path)
    docs = current_corpus(spark, folder)
    enc = vocab_ops.encode_text(docs, vocab, on_unknown="drop", keep=["doc_id", "text"])
    dec = vocab_ops.decode_tokens(enc, vocab, out_col="decoded")
    return dec.select("doc_id", n_chars(F.col("text")).alias("n_chars"),
                      (n_chars(F.col("text")) - F.size("ids")).cast("bigint").alias("n_unknown"),
                      (F.col("decoded") == F.col("text")).alias("roundtrip_ok"))


def vocab_coverage_by_lang(spark: SparkSession, folder: str, vocab_path: str = "vocab/run_b.txt") -> DataFrame:
    """Per language key: n_docs, n_chars, n_unknown, docs_clean, coverage of
    a stored vocabulary over that language's texts."""
    vocab = load_vocabulary(spark, folder, vocab_path)
    docs = current_corpus(spark, folder, ("lang", "text"))
    enc = vocab_ops.encode_text(docs, vocab, on_unknown="drop", keep=["lang", "text"])
    per = enc.select(lang_key(F.col("lang")).alias("lang"), n_chars(F.col("text")).alias("nc"),
                     (n_chars(F.col("text")) - F.size("ids")).alias("nu"))
    out = per.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("nc").cast("bigint").alias("n_chars"),
        F.sum("nu").cast("bigint").alias("n_unknown"),
        F.sum(F.when(F.col("nu") == 0, 1).otherwise(0)).cast("bigint").alias("docs_clean"))
    return out.withColumn("coverage", F.when(F.col("n_chars") > 0,
                                             1 - F.col("n_unknown") / F.col("n_chars")))


def document_length_quantiles(spark: SparkSession, folder: str,
                              qs=(0.01, 0.1, 0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000) -> DataFrame:
    """Per (split, q): an approximate length_q (rank error within 1/accuracy
    of n; q = 1.0 is the exact maximum) and n_docs."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    lens = corpus.docs.select("split", n_chars(F.col("text")).alias("len"))
    per = lens.groupBy("split").agg(F.percentile_approx("len", list(qs), accuracy).alias("p"),
                                    F.max("len").alias("mx"), F.count(F.lit(1)).alias("n_docs"))
    rows = per.select("split", "n_docs", "mx", F.posexplode("p").alias("i", "v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return rows.select("split", F.get(qarr, F.col("i")).alias("q"),
                       F.when(F.get(qarr, F.col("i")) >= 1.0, F.col("mx")).otherwise(F.col("v"))
                       .cast("bigint").alias("length_q"), "n_docs")


def corpus_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """split, doc_id, byte_offset, n_bytes: where each document starts in its
    split's joined corpus, computed as an exact bucketed running sum."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    sizes = corpus.docs.select("split", "doc_id", n_bytes(F.col("text")).alias("n_bytes"))
    ranked = ordered_prefix(sizes, "doc_id", ["n_bytes"], partition="split", n_rows=corpus.n_docs)
    return ranked.select("split", "doc_id", F.col("prefix_n_bytes").alias("byte_offset"), "n_bytes")


def sample_splits(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """split, doc_id: per split exactly max(1, floor(rate * c)) documents
    drawn without replacement by a seeded hash."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    return split_ops.sample_splits(corpus.docs.select("split", "doc_id"), rate=rate, seed=seed).select(
        "split", "doc_id")


def split_sizes(docs: DataFrame) -> DataFrame:
    """split, size: UTF-8 bytes of each split's joined corpus."""
    return docs.groupBy("split").agg(F.sum(n_bytes(F.col("text"))).cast("bigint").alias("size"))


def draw_chunk_starts(sizes: DataFrame, n: int = 200, batch_size: int = BATCH_SIZE, block: int = BLOCK_SIZE,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """split, chunk_id, byte_start: n independent starts per split, uniform
    on [0, S - B*T]; a split smaller than B*T bytes fails the job naming it."""
    need = batch_size * block
    small = [r["split"] for r in sizes.where(F.col("size") < need).collect()]
    if small:
        raise ValueError(f"split {small[0]} holds fewer than {need} bytes; cannot draw chunks from it")
    draws = sizes.select("split", "size", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("chunk_id"))
    start = uniform_int(F.col("size") - F.lit(need), seed, "chunk", F.col("split"), F.col("chunk_id"))
    return draws.select("split", F.col("chunk_id").cast("bigint").alias("chunk_id"),
                        start.cast("bigint").alias("byte_start"))


def sample_chunks(spark: SparkSession, folder: str, n: int = 200, seed: int = DEFAULT_SEED) -> DataFrame:
    """split, chunk_id, byte_start: random chunk starts of each split."""
    corpus = prepared_corpus(spark, folder, with_vocab=False)
    return draw_chunk_starts(split_sizes(corpus.docs), n, seed=seed)


def sample_windows(spark: SparkSession, folder: str, n: int = BATCH_SIZE, block: int = BLOCK_SIZE,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """doc_id, window_id, start: n random window starts per sequence of
    L > block + 1 code points, uniform on [0, L - block - 2]."""
    docs = current_corpus(spark, folder).select("doc_id", n_chars(F.col("text")).alias("L"))
    docs = docs.where(F.col("L") > block + 1)
    draws = docs.select("doc_id", "L", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("window_id"))
    start = uniform_int(F.col("L") - F.lit(block + 2), seed, "window", F.col("doc_id"), F.col("window_id"))
    return draws.select("doc_id", F.col("window_id").cast("int").alias("window_id"),
                        start.cast("int").alias("start"))


def upsert_feed_columns() -> tuple:
    return tuple(c for c in FEED_COLUMNS if c not in ("doc_id", "op", "ingested_at"))


def current_corpus_table(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, shard_path, position, lang, text, updated_at of the current corpus."""
    return current_documents(read_table(spark, folder, "corpus_docs"), upsert_feed_columns())


def unknown_chars(spark: SparkSession, folder: str, vocab_path: str = "vocab/run_b.txt") -> DataFrame:
    """ch, n_occurrences, n_requests: code points of the prompts (one per
    request) that a stored vocabulary lacks."""
    from charloom.operators.generate import collapse_requests

    vocab = load_vocabulary(spark, folder, vocab_path)
    prompts = collapse_requests(read_table(spark, folder, "prompt_requests"))
    return vocab_ops.unknown_chars(prompts.select("request_id", F.col("prompt").alias("text")),
                                   vocab.to_df(spark), "text", "request_id")


def round_fraction(n: int, fraction: float) -> int:
    return math.floor(n * fraction)


def drop_short_documents(spark: SparkSession, folder: str, block: int = BLOCK_SIZE) -> DataFrame:
    """doc_id, n_chars of the current documents long enough for one
    next-character window of `block` ids; shorter ones are dropped."""
    return filter_short(spark, folder, block, on_short="drop")


def read_chunks(spark: SparkSession, folder: str, n: int = 200, length: int | None = None,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """split, chunk_id, byte_start, raw: the bytes of n random chunk requests
    per split, fetched from each split's joined corpus by a range join on
    document byte offsets (the joined file is never built)."""
    from charloom.operators.chunks import CHUNK_BYTES, document_offsets
    from charloom.operators.chunks import read_chunks as fetch

    corpus = prepared_corpus(spark, folder, with_vocab=False)
    starts = draw_chunk_starts(split_sizes(corpus.docs), n, seed=seed)
    offsets = document_offsets(corpus.docs, corpus.n_docs)
    return fetch(corpus.docs, offsets, starts, length or CHUNK_BYTES, n_requests=2 * n)
