"""Jobs over prompt requests: validation, next-character distributions and
sampled completions under the count model or a saved transformer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.functions.random import DEFAULT_SEED
from charloom.operators import generate as gen
from charloom.operators.contexts import CONTEXT_LENGTH, SENT_ROWS, complete_with_contexts, count_contexts
from charloom.operators.counts import CountModel
from charloom.plans.prepare import prepared_corpus
from charloom.plans.training import _train_model
from charloom.session import new_scratch_dir
from charloom.sources.checkpoints import load_transformer
from charloom.sources.tables import read_table
from charloom.sources.vocab_files import load_vocabulary

DEFAULT_RUN = "run_a"
DEFAULT_STEP = 999


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return gen.collapse_requests(read_table(spark, folder, "prompt_requests"))


def prompt_validation(spark: SparkSession, folder: str, vocab_path: str = "vocab/run_a.txt",
                      quarantine_dir: str | None = None) -> DataFrame:
    """request_id, first_requested_at, n_rows, accepted, reason, n_new per
    request; rejected requests are also written to a quarantine table."""
    quarantine_dir = quarantine_dir or new_scratch_dir(spark, "prompt-quarantine")
    vocab = load_vocabulary(spark, folder, vocab_path)
    checked = gen.validate_requests(_requests(spark, folder), vocab).persist()
    checked.where(~F.col("accepted")).select("request_id", "first_requested_at", "reason").write.mode(
        "overwrite").parquet(quarantine_dir)
    return checked.select("request_id", "first_requested_at", "n_rows", "accepted", "reason", "n_new")


def _count_model_and_requests(spark: SparkSession, folder: str) -> tuple[CountModel, DataFrame]:
    corpus = prepared_corpus(spark, folder)
    model = _train_model(corpus)
    checked = gen.validate_requests(_requests(spark, folder), corpus.vocab)
    return model, checked


def next_token_probs_counts(spark: SparkSession, folder: str) -> DataFrame:
    """request_id, probs: p(. | last character of the prompt) under the
    order-1 count model, for each non-empty in-vocabulary prompt."""
    model, checked = _count_model_and_requests(spark, folder)
    ok = checked.where(F.col("prompt").isNotNull() & (F.col("prompt") != "")
                       & ~gen.has_unknown_char(F.col("prompt"), model.vocab))
    return gen.next_token_probs_counts(ok, model.broadcast(), model.vocab)


def sample_next_token(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """request_id, next_id: one categorical draw per request from its
    next-character distribution, by a seeded hash of the request id."""
    probs = next_token_probs_counts(spark, folder)
    return probs.select("request_id", gen.sample_from_weights(F.col("probs"), seed, F.col("request_id"))
                        .cast("int").alias("next_id"))


def generate_completions_counts(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                                out_dir: str | None = None) -> DataFrame:
    """request_id, completion, n_new for every accepted request, sampled
    character by character from the order-1 count model; rejected requests
    and completions are written keyed by request_id."""
    out_dir = out_dir or new_scratch_dir(spark, "completions")
    model, checked = _count_model_and_requests(spark, folder)
    checked = checked.persist()
    checked.where(~F.col("accepted")).select("request_id", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejected")
    out = gen.generate_with_counts(checked.where("accepted"), model.broadcast(), model.vocab, seed)
    out.write.mode("overwrite").parquet(f"{out_dir}/completions")
    return spark.read.parquet(f"{out_dir}/completions")


def generate_completions_context(spark: SparkSession, folder: str, k: int = CONTEXT_LENGTH, seed: int = DEFAULT_SEED,
                                 out_dir: str | None = None, sent_rows: int = SENT_ROWS) -> DataFrame:
    """request_id, completion, n_new for every accepted request, continued by
    characters that follow the last k characters, or as many of them as occur, in
    the train texts. Context counts, completions and rejected requests with
    their reason are written."""
    out_dir = out_dir or new_scratch_dir(spark, "completions")
    corpus = prepared_corpus(spark, folder)
    checked = gen.validate_requests(_requests(spark, folder), corpus.vocab).persist()
    checked.where(~F.col("accepted")).select("request_id", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    count_contexts(corpus.docs.where("split = 'train'"), corpus.vocab, k).write.mode("overwrite").parquet(f"{out_dir}/contexts")
    out = complete_with_contexts(checked.where("accepted"), spark.read.parquet(f"{out_dir}/contexts"), corpus.vocab, k, seed, sent_rows)
    out.write.mode("overwrite").parquet(f"{out_dir}/completions")
    checked.unpersist()
    return spark.read.parquet(f"{out_dir}/completions")


def next_token_probs_transformer(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN,
                                 step: int = DEFAULT_STEP) -> DataFrame:
    """request_id, probs under a saved transformer for each non-empty prompt
    inside its vocabulary, context cropped to the block size."""
    model = load_transformer(spark, folder, run_id, step)
    checked = gen.validate_requests(_requests(spark, folder), model.vocab)
    ok = checked.where(F.col("prompt").isNotNull() & (F.col("prompt") != "")
                       & ~gen.has_unknown_char(F.col("prompt"), model.vocab))
    return gen.next_token_probs_transformer(ok, model)


def generate_completions_transformer(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN,
                                     step: int = DEFAULT_STEP, seed: int = DEFAULT_SEED,
                                     out_dir: str | None = None) -> DataFrame:
    """request_id, completion, n_new for every accepted request, sampled from
    a saved transformer; rejected requests are written with their reason."""
    out_dir = out_dir or new_scratch_dir(spark, "completions")
    model = load_transformer(spark, folder, run_id, step)
    checked = gen.validate_requests(_requests(spark, folder), model.vocab).persist()
    checked.where(~F.col("accepted")).select("request_id", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejected")
    out = gen.generate_with_transformer(checked.where("accepted"), model, seed)
    out.write.mode("overwrite").parquet(f"{out_dir}/completions")
    return spark.read.parquet(f"{out_dir}/completions")
