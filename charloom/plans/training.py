"""Jobs that turn the current corpus into training examples and fit, store
and evaluate the smoothed count model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charloom.functions import kernels
from charloom.functions.random import DEFAULT_SEED, uniform, uniform_int
from charloom.functions.text import n_chars
from charloom.operators import counts as count_ops
from charloom.operators import sequences as seq_ops
from charloom.operators.chunks import CHUNK_BYTES, document_offsets, read_chunks
from charloom.operators.counts import CountModel
from charloom.operators.sequences import BATCH_SIZE, BLOCK_SIZE
from charloom.operators.vocab import Vocabulary, encode_text
from charloom.plans.corpus import draw_chunk_starts, split_sizes
from charloom.plans.prepare import PreparedCorpus, prepared_corpus
from charloom.session import new_scratch_dir
from charloom.sources import storage
from charloom.sources.shards import clean_bytes

EVAL_BATCHES = 200


def next_token_windows(spark: SparkSession, folder: str, block: int = BLOCK_SIZE,
                       stride: int | None = None) -> DataFrame:
    """split, doc_id, start, x, y: every tiled window of the current corpus."""
    corpus = prepared_corpus(spark, folder)
    return seq_ops.next_token_windows(corpus.docs, corpus.vocab, block, stride, keys=["split", "doc_id"])


def ranked_windows(corpus: PreparedCorpus, block: int = BLOCK_SIZE, stride: int | None = None) -> DataFrame:
    """Tiled windows with their rank within the split in (doc_id, start) order."""
    stride = stride or block
    lengths = corpus.docs.select("split", "doc_id", n_chars(F.col("text")).alias("n_ids"))
    first = seq_ops.first_window_ranks(lengths, block, stride, n_rows=corpus.n_docs)
    docs = corpus.docs.join(first, "doc_id")
    w = seq_ops.next_token_windows(docs, corpus.vocab, block, stride, keys=["split", "doc_id", "first_rank"])
    return w.withColumn("rank", seq_ops.window_rank(F.col("first_rank"), F.col("start"), stride))


def assemble_batches(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE,
                     block: int = BLOCK_SIZE) -> DataFrame:
    """split, batch_id, n_windows, x, y: tiled windows grouped B at a time per
    split in (doc_id, start) order."""
    corpus = prepared_corpus(spark, folder)
    return seq_ops.assemble_batches(ranked_windows(corpus, block), batch_size)


def write_batches(spark: SparkSession, folder: str, out_dir: str | None = None, max_rows: int = 1000,
                  batch_size: int = BATCH_SIZE, block: int = BLOCK_SIZE) -> DataFrame:
    """Build the tiled batches of the current corpus, export them partitioned
    by split with at most `max_rows` rows per file, with the vocabulary
    beside them, and return the rows read back: split, batch_id, x, y."""
    out_dir = out_dir or new_scratch_dir(spark, "batches")
    corpus = prepared_corpus(spark, folder)
    batches = seq_ops.assemble_batches(ranked_windows(corpus, block), batch_size)
    storage.write_batches(batches.select("split", "batch_id", "x", "y"), f"{out_dir}/batches", max_rows)
    storage.write_table(corpus.vocab.to_df(spark), f"{out_dir}/vocab")
    return storage.read_batches(spark, f"{out_dir}/batches")


def build_tiled_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The batch export job with default settings (B=32, T=128)."""
    return write_batches(spark, folder, out_dir)


def _train_model(corpus: PreparedCorpus, alpha: float = 1.0, block: int = BLOCK_SIZE) -> CountModel:
    train = corpus.docs.where(F.col("split") == "train")
    return count_ops.fit_order1(train, corpus.vocab, alpha, block)


def fit_next_token(spark: SparkSession, folder: str, order: int = 1, alpha: float = 1.0,
                   block: int = BLOCK_SIZE) -> DataFrame:
    """context, next_id, n, n_context, p of an order-k model counted over the
    train split's tiled windows."""
    corpus = prepared_corpus(spark, folder)
    train = corpus.docs.where(F.col("split") == "train")
    pairs = count_ops.window_pair_counts(train, corpus.vocab, block, block, order)
    return count_ops.fit_next_token(pairs, corpus.vocab.size, alpha)


def train_count_model(spark: SparkSession, folder: str, out_dir: str | None = None,
                      alpha: float = 1.0) -> DataFrame:
    """Fit the order-1 model on the train split, save it with its vocabulary
    and settings as tables, and return the saved pairs: context_id, next_id,
    n, n_context, p."""
    out_dir = out_dir or new_scratch_dir(spark, "count-model")
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus, alpha)
    storage.save_count_model(model, out_dir)
    return storage.load_count_model(spark, out_dir).pairs


def _mean_loss(scored: DataFrame, by: list[str]) -> DataFrame:
    return scored.groupBy(*by).agg(F.sum("n_tokens").cast("bigint").alias("n_tokens"),
                                   (F.sum("nll_sum") / F.sum("n_tokens")).alias("loss"))


def save_load_count_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and score the val split's tiled windows with both
    models: vocab_size, n_pairs, val_loss_saved, val_loss_loaded."""
    out_dir = out_dir or new_scratch_dir(spark, "count-model")
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    storage.save_count_model(model, out_dir)
    loaded = storage.load_count_model(spark, out_dir)
    val = corpus.docs.where(F.col("split") == "val")

    def val_loss(m: CountModel) -> float | None:
        row = _mean_loss(count_ops.score_windows(val, m, keys=["split"], per_position=False), []).collect()
        return row[0]["loss"] if row else None

    n_pairs = loaded.pairs.count()
    return spark.createDataFrame(
        [(loaded.vocab.size, n_pairs, val_loss(model), val_loss(loaded))],
        "vocab_size int, n_pairs bigint, val_loss_saved double, val_loss_loaded double")


def score_windows_counts(spark: SparkSession, folder: str) -> DataFrame:
    """split, doc_id, start, token_nll, nll_sum, n_tokens for every tiled
    window of both splits under the order-1 model fitted on train."""
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    return count_ops.score_windows(corpus.docs, model, keys=["split", "doc_id"])


def cross_entropy(spark: SparkSession, folder: str, by: str = "split") -> DataFrame:
    """group_key, n_tokens, loss: mean -ln p over all tiled-window positions
    of each split (by='split') or document (by='doc')."""
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    scored = count_ops.score_windows(corpus.docs, model, keys=["split", "doc_id"], per_position=False)
    if by == "split":
        key = F.col("split")
    elif by == "doc":
        key = F.col("doc_id").cast("string")
    else:
        raise ValueError("by must be 'split' or 'doc'")
    return _mean_loss(scored.withColumn("group_key", key), ["group_key"])


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, split, n_tokens (L-1), loss, perplexity over every
    next-character pair of each document with at least two characters."""
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    per = count_ops.document_nll(corpus.docs, model, keys=["doc_id", "split"]).where(F.col("n_tokens") >= 1)
    loss = F.col("nll_sum") / F.col("n_tokens")
    return per.select("doc_id", "split", "n_tokens", loss.alias("loss"), F.exp(loss).alias("perplexity"))


def top_perplexity_documents(spark: SparkSession, folder: str, k: int = 20, min_tokens: int = 128) -> DataFrame:
    """split, rank, doc_id, loss: the k documents per split with the highest
    loss (ties by smaller doc_id), among those with at least `min_tokens`.

    A row_number filter per split; Spark keeps only the top k of each split
    in every task before the shuffle (window group limit)."""
    scores = document_perplexity(spark, folder).where(F.col("n_tokens") >= min_tokens)
    w = Window.partitionBy("split").orderBy(F.col("loss").desc(), F.col("doc_id").asc())
    ranked = scores.select("split", F.row_number().over(w).alias("rank"), "doc_id", "loss")
    return ranked.where(F.col("rank") <= k).select("split", F.col("rank").cast("int"), "doc_id", "loss")


ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0)


def select_alpha_by_val_loss(spark: SparkSession, folder: str, alphas=ALPHAS) -> DataFrame:
    """alpha, val_loss, best: the order-1 model's val loss for each alpha.

    Train and val positions are counted once as (context, next) pairs; every
    alpha is then scored from those two small tables."""
    corpus = prepared_corpus(spark, folder)
    pairs = count_ops.window_pair_counts(corpus.docs, corpus.vocab, BLOCK_SIZE, BLOCK_SIZE, 1, keys=["split"])
    flat = pairs.select("split", F.col("context")[0].alias("context_id"), "next_id", "n").persist()
    train = flat.where(F.col("split") == "train").select("context_id", "next_id", "n")
    val = flat.where(F.col("split") == "val").select("context_id", "next_id", F.col("n").alias("m"))
    parts = [count_ops.order1_pairs_loss(val, train, corpus.vocab.size, a).select(
        F.lit(float(a)).alias("alpha"), F.col("loss").alias("val_loss")) for a in alphas]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy(F.col("val_loss").asc(), F.col("alpha").asc())
    return out.withColumn("best", F.row_number().over(w) == 1)


def _drawn_windows_task(vocab: Vocabulary, block: int, rate: float, seed: int):
    """The texts of windows kept by a hash, and the window of each task with the smallest one."""
    def run(batches):
        for batch in kernels.text_slices(batches, "text"):
            points, offsets, _ = kernels.text_code_points(batch.column("text"))
            row, start, _ = kernels.window_layout(np.diff(offsets), block, block)
            if not len(row):
                continue
            u = kernels.key_uniform(seed, 11, batch.column("doc_id").to_numpy().astype(np.int64)[row], start)
            chosen = np.flatnonzero((u < rate) | (u == u.min()))
            first = (offsets[:-1][row] + start)[chosen]
            texts = ["".join(map(chr, points[a:a + block + 1].tolist())) for a in first.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(u[chosen]), pa.array(texts, pa.string())], ["u", "text"])
    return run


def sampled_window_loss(spark: SparkSession, folder: str, rate: float = 0.05, seed: int = DEFAULT_SEED,
                        block: int = BLOCK_SIZE) -> DataFrame:
    """n_windows, loss: val loss of the count model over val tiled windows
    each kept with probability `rate` (at least one, if there is any). Only
    kept windows are scored; without windows the loss is null."""
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    val = corpus.docs.where(F.col("split") == "val").select("doc_id", "text")
    drawn = val.mapInArrow(_drawn_windows_task(corpus.vocab, block, rate, seed), "u double, text string").persist()
    least = drawn.agg(F.min("u")).first()[0]
    kept = drawn.where(F.col("u") < max(rate, math.nextafter(least, 2)) if least is not None else F.lit(False))
    scored = count_ops.score_windows(kept, model, block, keys=["u"], per_position=False)
    n_tokens = F.coalesce(F.sum("n_tokens"), F.lit(0))
    return scored.agg((n_tokens / block).cast("bigint").alias("n_windows"), (F.sum("nll_sum") / F.sum("n_tokens")).alias("loss"))


def draw_batches(corpus: PreparedCorpus, vocab: Vocabulary, n: int = EVAL_BATCHES, batch_size: int = BATCH_SIZE,
                 block: int = BLOCK_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """The trainer's random batch draw: per split n chunks of B*T-1 bytes at
    uniform starts of the joined corpus, decoded dropping invalid UTF-8 and
    CRs, encoded, then B window starts uniform on [0, L-T-2] each.

    Rows: split, batch_id, byte_start, starts, x, y."""
    docs = corpus.docs
    starts = draw_chunk_starts(split_sizes(docs), n, batch_size, block, seed)
    offsets = document_offsets(docs, corpus.n_docs)
    chunks = read_chunks(docs, offsets, starts, batch_size * block - 1, n_requests=2 * n)
    clean = clean_bytes(chunks.select(
        F.concat_ws(":", "split", F.col("chunk_id").cast("string"), F.col("byte_start").cast("string"))
        .alias("path"), F.col("raw").alias("content")))
    parts = F.split(F.col("path"), ":")
    texts = clean.select(F.get(parts, 0).alias("split"), F.get(parts, 1).cast("bigint").alias("batch_id"),
                         F.get(parts, 2).cast("bigint").alias("byte_start"), "text")
    enc = encode_text(texts, vocab, keep=["split", "batch_id", "byte_start"])
    L = F.size("ids")
    err = F.raise_error(F.concat(F.lit("chunk of split "), F.col("split"), F.lit(" decodes to too few ids")))
    guarded = enc.withColumn("ids", F.when(L > block + 1, F.col("ids")).otherwise(err.cast("array<int>")))
    slots = F.sequence(F.lit(0), F.lit(batch_size - 1))
    st = F.transform(slots, lambda i: uniform_int(F.size("ids") - F.lit(block + 2), seed, "window",
                                                  F.col("split"), F.col("batch_id"), i).cast("int"))
    with_st = guarded.withColumn("starts", st)
    return with_st.select(
        "split", "batch_id", "byte_start", "starts",
        F.transform("starts", lambda s: F.slice("ids", s + 1, block)).alias("x"),
        F.transform("starts", lambda s: F.slice("ids", s + 2, block)).alias("y"))


def draw_random_batches(spark: SparkSession, folder: str, out_dir: str | None = None, n: int = EVAL_BATCHES,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Random batches of each split, exported partitioned by split and read
    back: split, batch_id, byte_start, starts, x, y."""
    out_dir = out_dir or new_scratch_dir(spark, "random-batches")
    corpus = prepared_corpus(spark, folder)
    batches = draw_batches(corpus, corpus.vocab, n, seed=seed)
    storage.write_batches(batches, f"{out_dir}/batches", 1000)
    return storage.read_batches(spark, f"{out_dir}/batches")


def _score_batches_task(table):
    def run(batches):
        for batch in batches:
            xs = batch.column("x").to_pylist()
            ys = batch.column("y").to_pylist()
            tot = [float(table.value.nll(np.array(x), np.array(y)).sum()) for x, y in zip(xs, ys)]
            cnt = [int(np.array(x).size) for x in xs]
            yield pa.RecordBatch.from_arrays([batch.column("split"), pa.array(tot), pa.array(table.value.scored(np.array(cnt, np.int64)))],
                                             ["split", "nll_sum", "n_tokens"])
    return run


def estimate_loss_counts(spark: SparkSession, folder: str, n: int = EVAL_BATCHES, seed: int = DEFAULT_SEED) -> DataFrame:
    """split, n_tokens, loss: the count model's mean cross-entropy over n
    random batches of 32 windows of 128 per split."""
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    batches = draw_batches(corpus, corpus.vocab, n, seed=seed)
    scored = count_ops.add_parts(model.broadcast(), lambda table: batches.select("split", "x", "y").mapInArrow(
        _score_batches_task(table), "split string, nll_sum double, n_tokens bigint"), ["split"])
    return _mean_loss(scored, ["split"])
