"""Train the character transformer on the current corpus, data-parallel.

The trainer's loop: every step draws random batches of the train split
(random chunks of the joined corpus, cleaned and encoded, with random windows
in each), computes the mean cross-entropy gradient and takes one AdamW step
with the gradient norm clipped to 1; every `eval_interval` steps and at the
last one it estimates both splits' loss over `eval_iters` fresh random batches
before that step's update, prints it and saves a checkpoint.

On Spark:

* all training batches are drawn in one job up front (the same seeded draw as
  the random batch export) and written to the shared scratch folder, sorted
  by batch id, so each step reads only its own rows and a lost executor
  recomputes its task from a stable table;
* each step is one job: the step's `batches_per_step` batches are spread
  over tasks, each task runs forward and backward passes on its batches with
  the step's weights (a broadcast whose size is checked), and emits its
  gradient sum cut into fixed-size slices; a grouped aggregation sums each
  slice across tasks, so no single task reduces the whole model;
* the driver holds only what the optimizer needs (weights and two moment
  estimates, bounded by the model size) and applies the update;
* evaluation reuses the distributed scorer of saved checkpoints; every
  checkpoint is written in the checkpoint table layout, with a run
  configuration row and the vocabulary file, so the checkpoint jobs can load,
  score and plot it.

With `batches_per_step=1` a step sees one batch of B windows, as the
single-device trainer does; larger values train with a proportionally larger
global batch across the cluster.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from charloom.functions.random import DEFAULT_SEED
from charloom.operators import backprop
from charloom.operators import transformer as tf
from charloom.operators.sequences import BATCH_SIZE, BLOCK_SIZE
from charloom.plans.prepare import PreparedCorpus, prepared_corpus
from charloom.plans.training import draw_batches
from charloom.session import new_scratch_dir
from charloom.sources.checkpoints import (MAX_BROADCAST_VALUES, Transformer, TransformerConfig,
                                          required_tensors)
from charloom.sources.storage import write_table
from charloom.sources.vocab_files import load_vocabulary

log = logging.getLogger("charloom.training")

# Gradient slices summed by one reducer task each.
SLICE_VALUES = 1 << 20


def _flat_layout(spec):
    offsets, pos = {}, 0
    for name, shape in spec:
        size = int(np.prod(shape))
        offsets[name] = (pos, size, shape)
        pos += size
    return offsets, pos


def _grad_task(handle, config: dict, dropout: float, seed: int, step: int, names: list[str], total: int):
    def run(batches):
        tf._one_thread()
        w = handle.value
        acc = None
        n = 0
        loss_sum = 0.0
        rows = []
        for rb in batches:
            rows += zip(rb.column("batch_id").to_pylist(), rb.column("x").to_pylist(), rb.column("y").to_pylist())
        if not rows:
            return
        # A task holds a few batches; taking them in batch order makes the
        # sum the same whatever order the shuffle delivered them in.
        rows.sort(key=lambda r: r[0])
        first = rows[0][0]
        for bid, x, y in rows:
            rng = np.random.default_rng([seed, step, int(bid)]) if dropout > 0 else None
            loss, g = backprop.loss_and_grads(w, config, np.asarray(x, np.int64), np.asarray(y, np.int64),
                                              dropout, rng)
            flat = np.concatenate([g[k].ravel() for k in names]).astype(np.float64)
            acc = flat if acc is None else acc + flat
            n += 1
            loss_sum += loss
        for s, lo in enumerate(range(0, total, SLICE_VALUES)):
            part = acc[lo: lo + SLICE_VALUES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s], pa.int32()), pa.array([first], pa.int64()), pa.array([n], pa.int64()),
                 pa.array([loss_sum]), pa.array([part], pa.list_(pa.float64()))],
                ["slice", "first_batch", "n", "loss_sum", "g"])
    return run


def _sum_slices(pdf: pd.DataFrame) -> pd.DataFrame:
    # Rows arrive in shuffle-fetch order; summing in task order makes the
    # result bit-for-bit the same when a step is recomputed.
    pdf = pdf.sort_values("first_batch", kind="stable")
    g = np.zeros(len(pdf["g"].iloc[0]))
    for part in pdf["g"]:
        g += part
    return pd.DataFrame({"slice": [int(pdf["slice"].iloc[0])], "first_batch": [int(pdf["first_batch"].min())],
                         "n": [int(pdf["n"].sum())], "loss_sum": [float(pdf["loss_sum"].sum())], "g": [g]})


GRAD_SCHEMA = "slice int, first_batch bigint, n bigint, loss_sum double, g array<double>"


def distributed_gradient(batches: DataFrame, w: dict, config: dict, names: list[str], dropout: float,
                         seed: int, step: int) -> tuple[float, int, dict]:
    """Mean loss, number of batches and mean gradient over the rows of
    `batches` (batch_id, x, y), computed by Spark tasks and summed slice by
    slice."""
    spark = batches.sparkSession
    spec = [(k, list(w[k].shape)) for k in names]
    offsets, total = _flat_layout(spec)
    handle = spark.sparkContext.broadcast(w)
    try:
        partial = batches.select("batch_id", "x", "y").mapInArrow(
            _grad_task(handle, config, dropout, seed, step, names, total), GRAD_SCHEMA)
        summed = partial.groupBy("slice").applyInPandas(_sum_slices, GRAD_SCHEMA).collect()
    finally:
        handle.unpersist()
    if not summed:
        raise ValueError(f"step {step} has no training batches")
    summed.sort(key=lambda r: r["slice"])
    n = summed[0]["n"]
    flat = np.concatenate([np.asarray(r["g"], np.float64) for r in summed]) / n
    grads = {k: flat[o: o + s].reshape(shape).astype(np.float32) for k, (o, s, shape) in offsets.items()}
    return summed[0]["loss_sum"] / n, n, grads


def estimate_split_losses(corpus: PreparedCorpus, model: Transformer, eval_iters: int, batch_size: int,
                          seed: int) -> dict:
    """Mean loss per split over `eval_iters` random batches of each split."""
    batches = draw_batches(corpus, model.vocab, eval_iters, batch_size, model.config.block_size, seed)
    windows = batches.select("split", F.explode(F.arrays_zip("x", "y")).alias("w")).select(
        "split", F.col("w.x").alias("x"), F.col("w.y").alias("y"))
    scored = tf.score_given_windows(windows, model, ["split"], n_windows=2 * eval_iters * batch_size)
    rows = scored.groupBy("split").agg((F.sum("nll_sum") / F.sum("n_tokens")).alias("loss")).collect()
    return {r["split"]: r["loss"] for r in rows}


CHECKPOINT_SCHEMA = "run_id string, step bigint, name string, shape array<int>, values array<float>"


def _save_checkpoint(spark: SparkSession, out_dir: str, run_id: str, step: int, w: dict, names: list[str]) -> None:
    rows = [(run_id, step, k, [int(d) for d in w[k].shape], w[k].ravel().astype(np.float32).tolist())
            for k in names]
    (spark.createDataFrame(rows, CHECKPOINT_SCHEMA).write.mode("append")
     .parquet(f"{out_dir}/checkpoint_tensors.parquet"))


STEPS_SCHEMA = "run_id string, step bigint, loss double, grad_norm double"
LOSSES_SCHEMA = "run_id string, step bigint, train_loss double, val_loss double"
OPTIMIZER_SCHEMA = "run_id string, step bigint, name string, t int, m array<float>, v array<float>"


def _read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col("run_id") == run_id)
    except AnalysisException:
        return None


def _save_state(spark: SparkSession, out_dir: str, run_id: str, step: int, w: dict, opt: backprop.AdamW,
                names: list[str], steps: list, losses: tuple | None) -> None:
    """Append the updates since the last save, the checkpoint, the optimizer
    state and, last, the loss row, which marks the save complete."""
    if steps:
        spark.createDataFrame(steps, STEPS_SCHEMA).write.mode("append").parquet(f"{out_dir}/steps.parquet")
    _save_checkpoint(spark, out_dir, run_id, step, w, names)
    rows = [(run_id, step, k, opt.t, opt.m[k].ravel().tolist() if k in opt.m else None,
             opt.v[k].ravel().tolist() if k in opt.v else None) for k in names]
    spark.createDataFrame(rows, OPTIMIZER_SCHEMA).write.mode("append").parquet(f"{out_dir}/optimizer_state.parquet")
    if losses is not None:
        spark.createDataFrame([losses], LOSSES_SCHEMA).write.mode("append").parquet(f"{out_dir}/losses.parquet")


def _resume_point(spark: SparkSession, out_dir: str, run_id: str, spec, opt: backprop.AdamW) -> tuple[int, dict] | None:
    """The last completely saved step of the run in `out_dir` and its weights,
    with `opt` restored to the state saved with them; None when nothing was
    saved."""
    losses = _read_run(spark, f"{out_dir}/losses.parquet", run_id)
    done = losses.agg(F.max("step")).collect()[0][0] if losses is not None else None
    if done is None:
        return None
    shapes = dict(spec)
    w, m, v, t = {}, {}, {}, 0
    ckpt = _read_run(spark, f"{out_dir}/checkpoint_tensors.parquet", run_id).where(F.col("step") == done)
    for r in ckpt.dropDuplicates(["name"]).collect():
        w[r["name"]] = np.asarray(r["values"], np.float32).reshape(shapes[r["name"]])
    state = _read_run(spark, f"{out_dir}/optimizer_state.parquet", run_id).where(F.col("step") == done)
    for r in state.dropDuplicates(["name"]).collect():
        t = r["t"]
        if r["m"] is not None:
            m[r["name"]] = np.asarray(r["m"], np.float32).reshape(shapes[r["name"]])
            v[r["name"]] = np.asarray(r["v"], np.float32).reshape(shapes[r["name"]])
    missing = [k for k in shapes if k not in w]
    if missing:
        raise ValueError(f"saved step {done} of run {run_id} lacks {missing[0]}")
    opt.t, opt.m, opt.v = t, m, v
    return done, w


def train_char_transformer(spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str = "train",
                           n_embd: int = 256, n_head: int = 8, n_layer: int = 6, block_size: int = BLOCK_SIZE,
                           batch_size: int = BATCH_SIZE, max_iters: int = 20000, learning_rate: float = 3e-4,
                           dropout: float = 0.1, eval_interval: int = 100, eval_iters: int = 200,
                           batches_per_step: int = 1, seed: int = DEFAULT_SEED, verbose: bool = True,
                           resume: bool = False) -> DataFrame:
    """Train on the current corpus of `folder` and return the loss report
    read back from `out_dir`: run_id, step, train_loss, val_loss.

    `out_dir` becomes a table folder (one <name>.parquet per table) holding
    checkpoint_tensors, run_configs and vocab_files in the layout the
    checkpoint jobs read, losses (the report), steps (run_id, step, loss,
    grad_norm of every update) and optimizer_state. Everything is saved at
    each evaluation; with `resume` a run continues from its last complete
    save in `out_dir` and ends exactly as an uninterrupted run would. With
    `verbose` each evaluation's losses are also printed."""
    if n_embd % n_head:
        raise ValueError("n_embd must be a multiple of n_head")
    out_dir = out_dir or new_scratch_dir(spark, "transformer")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    corpus = prepared_corpus(spark, folder)
    vocab = corpus.vocab
    cfg = TransformerConfig(n_embd, n_head, n_layer, block_size, vocab.size)
    spec = required_tensors(cfg)
    names = [k for k, _ in spec]
    n_params = sum(int(np.prod(s)) for _, s in spec)
    if n_params > MAX_BROADCAST_VALUES:
        raise ValueError(f"model of {n_params} weights exceeds the broadcast limit {MAX_BROADCAST_VALUES}")
    config = dict(n_layer=n_layer, n_head=n_head, head_size=n_embd // n_head)
    opt = backprop.AdamW(names, lr=learning_rate)
    vocab_path = f"vocab/{run_id}.txt"
    first_step = 0
    resumed = _resume_point(spark, out_dir, run_id, spec, opt) if resume else None
    if resumed is not None:
        first_step, w = resumed
        saved = load_vocabulary(spark, out_dir, vocab_path)
        if saved.chars != vocab.chars:
            raise ValueError(f"the corpus vocabulary differs from the one run {run_id} was trained with")
    else:
        w = backprop.init_weights(spec, seed)
        content = "".join(ch + "\n" for ch in vocab.chars).encode("utf-8")
        write_table(spark.createDataFrame([(vocab_path, started, bytearray(content))],
                                          "path string, modification_time timestamp, content binary"),
                    f"{out_dir}/vocab_files.parquet")
        write_table(spark.createDataFrame(
            [(run_id, n_embd, n_head, n_layer, block_size, float(dropout), float(learning_rate), vocab_path,
              vocab.size, max_iters, started)],
            "run_id string, n_embd int, n_head int, n_layer int, block_size int, dropout double, "
            "learning_rate double, vocab_path string, vocab_size int, max_iters int, started_at timestamp"),
            f"{out_dir}/run_configs.parquet")
        train = PreparedCorpus(corpus.docs.where(F.col("split") == "train"), corpus.n_train, corpus.n_train, vocab)
        drawn = draw_batches(train, vocab, max_iters * batches_per_step, batch_size, block_size, seed)
        (drawn.select("batch_id", "x", "y").orderBy("batch_id").write.mode("overwrite")
         .parquet(f"{out_dir}/train_batches.parquet"))
    batches = spark.read.parquet(f"{out_dir}/train_batches.parquet")

    steps: list = []
    for step in range(first_step, max_iters):
        if (step % eval_interval == 0 or step == max_iters - 1) and not (resumed and step == first_step):
            model = Transformer(cfg, w, vocab, run_id, step)
            losses = estimate_split_losses(corpus, model, eval_iters, batch_size, seed + 1 + step)
            _save_state(spark, out_dir, run_id, step, w, opt, names, steps,
                        (run_id, step, losses.get("train"), losses.get("val")))
            steps = []
            line = ", ".join(f"{k}={v}" for k, v in (("run_id", run_id), ("step", step), ("train_loss", losses.get("train")),
                                                     ("val_loss", losses.get("val"))))
            log.info(line)
            if verbose:
                print(line, flush=True)
        lo = step * batches_per_step
        # One batch per task, up to one task per core: each batch is a full
        # forward and backward pass. A single batch needs no shuffle.
        mine = batches.where(F.col("batch_id").between(lo, lo + batches_per_step - 1))
        if batches_per_step > 1:
            mine = mine.repartition(min(batches_per_step, spark.sparkContext.defaultParallelism), "batch_id")
        loss, _, grads = distributed_gradient(mine, w, config, names, dropout, seed, step)
        norm = opt.step(w, grads)
        steps.append((run_id, step, float(loss), norm))
    if first_step < max_iters:
        _save_state(spark, out_dir, run_id, max_iters, w, opt, names, steps, None)
    return spark.read.parquet(f"{out_dir}/losses.parquet").where(F.col("run_id") == run_id).dropDuplicates(
        ["run_id", "step"])


def quick_train_char_transformer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A short run of the same trainer for trying a corpus: a 2-layer, 64-wide
    model with the default context of 128, 40 steps of 4 batches of 32
    windows, losses over 10 batches per split every 20 steps."""
    return train_char_transformer(spark, folder, out_dir, run_id="quick", n_embd=64, n_head=4, n_layer=2,
                                  max_iters=40, eval_interval=20, eval_iters=10, batches_per_step=4,
                                  verbose=False)
