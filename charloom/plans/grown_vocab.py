"""Trained checkpoints carried over to a corpus with new characters.

New characters renumber all later ids of a vocabulary. The rows of the tensors that have
one row for each character move to the new ids; new characters get small random
weights, so that training can go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.functions.random import DEFAULT_SEED
from charloom.operators.vocab import UNICODE_SIZE, Vocabulary, collect_vocabulary
from charloom.plans.prepare import current_corpus
from charloom.session import new_scratch_dir
from charloom.sources import checkpoints as ck
from charloom.sources.storage import write_table
from charloom.sources.tables import read_table
from charloom.sources.vocab_files import load_vocabulary, write_vocab_file

#: Tensors with one row for each character.
CHARACTER_TENSORS = ("token_embedding_table.weight", "lm_head.weight", "lm_head.bias")
DEVIATION = 0.02


def grow_tensors(tensors: DataFrame, old: Vocabulary, new: Vocabulary, seed: int = DEFAULT_SEED) -> DataFrame:
    """`name, shape, values` with the character tensors in the order of a larger vocabulary.

    Old characters keep their values exactly. A new character's weights are normal with
    deviation 0.02, drawn by its code point and the tensor's name, its bias is 0."""
    kept = np.searchsorted(new.code_points, old.code_points)
    if new.size < old.size or not np.array_equal(new.code_points[np.minimum(kept, new.size - 1)], old.code_points):
        raise ValueError("the new vocabulary lacks characters of the old one")
    added = np.setdiff1d(np.arange(new.size), kept)

    def run(batches):
        for batch in batches:
            for name, shape, values in zip(*(c.to_pylist() for c in batch.columns)):
                if name in CHARACTER_TENSORS:
                    grown = np.zeros((new.size, *shape[1:]), np.float32)
                    grown[kept] = np.array(values, np.float32).reshape(shape)
                    if len(shape) > 1:
                        for row in added:
                            key = (CHARACTER_TENSORS.index(name) * UNICODE_SIZE + int(new.code_points[row]), seed)
                            grown[row] = np.random.default_rng(key).normal(0, DEVIATION, shape[1:])
                    shape, values = list(grown.shape), grown.ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([shape], pa.list_(pa.int32())), pa.array([values], pa.list_(pa.float32()))],
                    ["name", "shape", "values"])

    return tensors.select("name", "shape", "values").mapInArrow(run, "name string, shape array<int>, values array<float>")


def grow_checkpoint_vocab(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """run_id, step, name, shape, values: each run's last complete checkpoint, fitted to the
    characters of its own vocabulary and of all current texts.

    Writes below `out_dir` each run's new vocabulary file (`vocab/<run_id>`) and the run
    settings with the new vocabulary sizes (`run_configs`). A run without a complete
    checkpoint gives no rows."""
    out_dir = out_dir or new_scratch_dir(spark, "grown-checkpoints")
    last = {r.run_id: r.step for r in ck.validate_checkpoints(spark, folder).where("complete").groupBy("run_id").agg(
        F.max("step").alias("step")).collect()}
    corpus = collect_vocabulary(current_corpus(spark, folder))
    sizes, grown = [], spark.createDataFrame([], "run_id string, step long, name string, shape array<int>, values array<float>")
    for run_id, config in sorted(ck.run_configs(spark, folder).items()):
        old = load_vocabulary(spark, folder, config["vocab_path"])
        new = Vocabulary(np.union1d(old.code_points, corpus.code_points).astype(np.uint32))
        write_vocab_file(new.to_df(spark), f"{out_dir}/vocab/{run_id}")
        sizes.append((run_id, f"{out_dir}/vocab/{run_id}", new.size))
        if run_id in last:
            tensors = grow_tensors(ck.load_checkpoint(spark, folder, run_id, last[run_id]), old, new, seed)
            grown = grown.union(tensors.select(F.lit(run_id), F.lit(last[run_id]).cast("long"), "name", "shape", "values"))
    configs = read_table(spark, folder, "run_configs").drop("vocab_path", "vocab_size")
    write_table(configs.join(spark.createDataFrame(sizes, "run_id string, vocab_path string, vocab_size int"), "run_id"),
                f"{out_dir}/run_configs")
    return grown
