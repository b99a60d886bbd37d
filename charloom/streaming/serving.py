"""Serve prompt requests as they arrive, completing each request once.

The count model is fitted once before the stream starts and its table
of character pairs is sent to the tasks. A keyed stateful step remembers, per request_id, that
the request was seen: the first micro-batch holding a request passes on its
earliest row (retries and repeats in that batch collapse to it), and every
later arrival of the same id is dropped there. The state lives in Spark's
state store, partitioned by request_id and versioned with the stream's
checkpoint, so a micro-batch touches only the state of its own ids, never
the history of the stream.

Each passed request is validated and completed; completions and rejections
are written per micro-batch id. A batch that Spark replays after a failure
rewrites its own rows from the same state version: after a stop and restart
no request is lost or answered twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from charloom.functions.random import DEFAULT_SEED
from charloom.operators import generate as gen
from charloom.operators.counts import CountModel
from charloom.session import new_scratch_dir
from charloom.streaming.keyed_table import BatchLog
from charloom.streaming.sources import run_until_caught_up, table_stream

REQUEST_SCHEMA = "request_id bigint, prompt string, max_new_tokens int, requested_at timestamp"


def _first_arrival(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest row of a request the first time its id is seen."""
    if state.exists:
        for _ in rows:
            pass
        return
    frames = [f for f in rows if len(f)]
    if not frames:
        return
    pdf = pd.concat(frames)
    state.update((True,))
    yield pdf.sort_values("requested_at", kind="stable").head(1)[
        ["request_id", "prompt", "max_new_tokens", "requested_at"]]


def first_arrivals(requests: DataFrame) -> DataFrame:
    """Streaming (request_id, prompt, max_new_tokens, requested_at), one row
    per request_id over the whole stream, at its first arrival."""
    return requests.select("request_id", "prompt", "max_new_tokens", "requested_at").groupBy(
        "request_id").applyInPandasWithState(
        _first_arrival, outputStructType=REQUEST_SCHEMA, stateStructType="seen boolean",
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)


class PromptServer:
    """Completion and rejection logs of one serving stream under `root`."""

    def __init__(self, root: str, model: CountModel, seed: int = DEFAULT_SEED):
        self.root = root.rstrip("/")
        self.completions = BatchLog(f"{self.root}/completions")
        self.rejected = BatchLog(f"{self.root}/rejected")
        self.checkpoint = f"{self.root}/checkpoint"
        self.vocab = model.vocab
        self.tables = model.broadcast()
        self.seed = seed

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Validate and complete the requests first seen in one micro-batch."""
        fresh = batch.select("request_id", "prompt", "max_new_tokens",
                             F.col("requested_at").alias("first_requested_at"))
        checked = gen.validate_requests(fresh, self.vocab).persist()
        try:
            self.rejected.append(checked.where(~F.col("accepted")).select(
                "request_id", F.col("first_requested_at").alias("requested_at"), "reason"), batch_id)
            accepted = checked.where("accepted")
            done = gen.generate_with_counts(accepted, self.tables, self.vocab, self.seed)
            out = done.join(accepted.select("request_id", F.col("first_requested_at").alias("requested_at")),
                            "request_id")
            self.completions.append(out.select("request_id", "completion", "n_new", "requested_at"), batch_id)
        finally:
            checked.unpersist()

    def run(self, requests: DataFrame) -> None:
        run_until_caught_up(first_arrivals(requests), self.handle, self.checkpoint)

    def served(self, spark: SparkSession) -> DataFrame:
        """request_id, completion, n_new, requested_at of every answered request."""
        log = self.completions.read(spark)
        if log is None:
            return spark.createDataFrame([], "request_id bigint, completion string, n_new int, "
                                             "requested_at timestamp")
        return log.select("request_id", "completion", "n_new", "requested_at")


def stream_prompt_completions(spark: SparkSession, folder: str, root: str | None = None,
                              max_files_per_trigger: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the order-1 count model on the current corpus of `folder`, then
    serve its prompt_requests as a stream; returns every completion."""
    from charloom.plans.prepare import prepared_corpus
    from charloom.plans.training import _train_model

    corpus = prepared_corpus(spark, folder)
    server = PromptServer(root or new_scratch_dir(spark, "prompt-server"), _train_model(corpus), seed)
    server.run(table_stream(spark, folder, "prompt_requests", max_files_per_trigger))
    return server.served(spark)
