"""Which context length and smoothing a count model should use, and how much text it needs.

All models are judged from counts. One pass counts each (context, next character) of
the tiled windows for every context length, in the train parts and in the val split
alike. A model's cost then is a sum over the distinct val rows: no position is scored,
and adding models or parts doesn't add passes over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charloom.functions.text import n_chars
from charloom.operators.contexts import CONTEXT_LENGTH, count_contexts
from charloom.operators.ordering import nth_smallest
from charloom.operators.sequences import BLOCK_SIZE
from charloom.operators.vocab import Vocabulary
from charloom.plans.prepare import prepared_corpus
from charloom.plans.training import ALPHAS

#: Shares of the train documents that `extraction_rate_curve` compares.
RATES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)


def model_losses(docs: DataFrame, vocab: Vocabulary, n_parts: int = 1, orders: int = CONTEXT_LENGTH,
                 alphas: Sequence[float] = ALPHAS, block: int = BLOCK_SIZE) -> dict[tuple[int, int, float], float]:
    """Mean cost in nats of a val position, by (part, order, alpha).

    `docs` has `part, text`: part -1 is the val split. A model of part p is fitted on all
    texts of parts 0 to p. Its context at window position t is the last min(t+1, order)
    characters of the window. Without val windows the result is empty."""
    counted = count_contexts(docs, vocab, orders, block, ["part"]).where("context != ''")

    def total(column: str, parts):
        return F.sum(F.when(parts, F.col(column)).otherwise(0))

    fitted = [(kind, p) for kind in ("n", "n_first") for p in range(n_parts)]
    rows = counted.groupBy("context", "next_char").agg(
        *[total(kind, F.col("part").between(0, p)).alias(f"{kind}_{p}") for kind, p in fitted],
        *[total(kind, F.col("part") == -1).alias(f"val_{kind}") for kind in ("n", "n_first")])
    # A context is followed by at most V characters, so that no window grows with the texts.
    same = Window.partitionBy("context")
    rows = rows.select("*", *[F.sum(f"{kind}_{p}").over(same).alias(f"all_{kind}_{p}") for kind, p in fitted]).where("val_n > 0")

    def cost(kind: str, p: int, alpha: float):
        share = (F.col(f"{kind}_{p}") + F.lit(float(alpha))) / (F.col(f"all_{kind}_{p}") + F.lit(float(alpha) * vocab.size))
        return F.sum(-F.ln(share) * F.col(f"val_{kind}"))

    models = [(kind, p, a) for kind, p in fitted for a in alphas]
    sums = {r[0]: r[1:] for r in rows.groupBy(F.char_length("context")).agg(
        F.sum("val_n"), *[cost(*m) for m in models]).collect()}
    if not sums:
        return {}
    positions = sums[1][0]
    found = {}
    for at, (kind, p, alpha) in enumerate(models, 1):
        if kind == "n":
            # The first positions of a window have shorter contexts, which a model counts at these positions only.
            early = models.index(("n_first", p, alpha)) + 1
            for order in range(1, orders + 1):
                costs = [sums[order][at], *[sums[j][early] for j in range(1, order)]]
                found[p, order, alpha] = math.fsum(costs) / positions
    return found


def select_order_by_val_loss(spark: SparkSession, folder: str, orders: int = CONTEXT_LENGTH, alphas=ALPHAS) -> DataFrame:
    """context_length, alpha, val_loss, best: for each context length the smoothing
    with the lowest val loss, and which context length is best (ties to the
    smaller). Without val windows there are no rows."""
    corpus = prepared_corpus(spark, folder)
    docs = corpus.docs.select(F.when(F.col("split") == "train", 0).otherwise(-1).alias("part"), "text")
    losses = model_losses(docs, corpus.vocab, 1, orders, alphas)
    rows = [min((loss, order, alpha) for (_, order, alpha), loss in losses.items() if order == o)
            for o in range(1, orders + 1) if losses]
    return spark.createDataFrame([(order, float(alpha), loss, (loss, order, alpha) == min(rows)) for loss, order, alpha in rows],
                                 "context_length int, alpha double, val_loss double, best boolean")


def _hash_number(key: Column) -> Column:
    """The first 30 hex digits of a key's MD5 as a number."""
    digits = F.md5(key.cast("string").cast("binary"))
    high, low = (F.conv(F.substring(digits, at, 15), 16, 10).cast("decimal(19,0)") for at in (1, 16))
    return (high * F.lit(2 ** 60).cast("decimal(19,0)") + low).cast("decimal(38,0)")


def extraction_rate_curve(spark: SparkSession, folder: str, rates=RATES, orders: int = CONTEXT_LENGTH, alphas=ALPHAS) -> DataFrame:
    """rate, n_docs, n_chars, n_unseen, context_length, alpha, val_loss: the best model
    that each share of the train documents gives, and how many characters of the val
    texts the share lacks.

    Shares are the first documents by the MD5 of their id, so that each holds the
    smaller ones. A share without windows costs ln V. Without train documents or val
    windows there are no rows."""
    corpus = prepared_corpus(spark, folder)
    schema = "rate double, n_docs long, n_chars long, n_unseen int, context_length int, alpha double, val_loss double"
    if not corpus.n_train:
        return spark.createDataFrame([], schema)
    rates = sorted(rates)
    hashed = corpus.docs.select("split", "text", _hash_number(F.col("doc_id")).alias("place"))
    train = hashed.where("split = 'train'")
    part = F.lit(len(rates) - 1)
    for p in range(len(rates) - 2, -1, -1):
        last = nth_smallest(train, "place", {0: max(1, math.floor(rates[p] * corpus.n_train)) - 1})[0]
        part = F.when(F.col("place") <= F.lit(str(last)).cast("decimal(38,0)"), p).otherwise(part)
    docs = hashed.select(F.when(F.col("split") == "val", -1).otherwise(part).alias("part"), "text")
    losses = model_losses(docs, corpus.vocab, len(rates), orders, alphas)
    if not losses:
        return spark.createDataFrame([], schema)
    sizes = {r.part: r for r in docs.groupBy("part").agg(
        F.count("*").alias("docs"), F.sum(n_chars(F.col("text"))).alias("chars"), F.max(n_chars(F.col("text"))).alias("longest")).collect()}
    letters: dict[int, set[str]] = {}
    for r in count_contexts(docs, corpus.vocab, 0, keys=["part"]).select("part", "next_char").collect():
        letters.setdefault(r.part, set()).add(r.next_char)
    rows = []
    for p, rate in enumerate(rates):
        share = [q for q in range(p + 1) if q in sizes]
        if max(sizes[q].longest for q in share) > BLOCK_SIZE:
            loss, order, alpha = min((loss, order, alpha) for (q, order, alpha), loss in losses.items() if q == p)
        else:
            loss, order, alpha = math.log(corpus.vocab.size), 1, min(alphas)
        unseen = letters[-1].difference(*[letters.get(q, ()) for q in share])
        rows.append((float(rate), sum(sizes[q].docs for q in share), sum(sizes[q].chars for q in share), len(unseen),
                     order, float(alpha), loss))
    return spark.createDataFrame(rows, schema)
