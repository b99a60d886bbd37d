"""Toxicity scores from subword vectors.

Every run of three to five bytes is a subword with a vector; a passage of a text is
the mean of its subwords' vectors and goes through a linear softmax. Vectors and
softmax are trained together. A misspelt word shares most of its subwords with the
word, and so its vectors. A text's score is that of its worst passage, so a few
words stand out in a long text as they do in a short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.texts import _FOLD, ALNUM, map_texts, slices, text_bytes
from charloom.sources.tables import read_table

GRAMS = (3, 4, 5)
BUCKETS, WIDTH = 1 << 18, 8
PASSAGE_BYTES = 40
#: A model is fitted on at most so many labelled rows, those with the smallest hash
#: of their id, each with a text of at most so many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 6000, 20_000
EPOCHS = 4
THRESHOLD = 0.3

_SYMBOLS = np.where(ALNUM, _FOLD, 32).astype(np.uint32)


class Passages:
    """Subword buckets of some texts and the passage in which each begins."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        pieces = -(-sizes // PASSAGE_BYTES)
        self.first = np.append(0, np.cumsum(pieces))
        self.row = np.repeat(np.arange(len(sizes)), pieces)
        self.begin = offsets[self.row] + (np.arange(len(self.row)) - self.first[self.row]) * PASSAGE_BYTES
        self.end = np.minimum(self.begin + PASSAGE_BYTES, offsets[self.row + 1])
        symbol = _SYMBOLS[data]
        code = symbol.copy()
        self.buckets = []
        for n in range(2, max(GRAMS) + 1):
            code = code[:-1] * np.uint32(0x01000193) + symbol[n - 1:] if len(code) > 1 else code[:0]
            if n in GRAMS:
                mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                self.buckets.append((mixed >> np.uint32(32 - 18)).astype(np.int32))
        # A subword may run on into the next passage, never into the next text.
        self.last = [np.minimum(self.end, offsets[self.row + 1] - n + 1) for n in GRAMS]

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Of each passage: the mean weight of its subwords, and the bias."""
        total, n = np.zeros(len(self.row)), np.zeros(len(self.row))
        for buckets, last in zip(self.buckets, self.last):
            sums = np.append(0.0, np.cumsum(weights[buckets], dtype=np.float64))
            last = np.maximum(last, self.begin)
            total += sums[np.minimum(last, len(buckets))] - sums[np.minimum(self.begin, len(buckets))]
            n += last - self.begin
        return total / np.maximum(n, 1) + bias

    def worst(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
        """Index and logit of each text's highest passage; -1 and the bias for a text without one."""
        n = len(self.first) - 1
        logit, at, value = self.logits(weights, bias), np.full(n, -1), np.full(n, float(bias))
        order = np.lexsort((-logit, self.row))
        full = np.flatnonzero(np.diff(self.first))
        at[full] = order[self.first[full]]
        value[full] = logit[at[full]]
        return at, value

    def subwords(self, passage: int) -> np.ndarray:
        return np.concatenate([b[self.begin[passage]:max(last[passage], self.begin[passage])] for b, last in zip(self.buckets, self.last)])


def fit(texts: list[str], toxic: list[int], epochs: int = EPOCHS, seed: int = 1) -> tuple[np.ndarray, float]:
    """The weight of each subword bucket in the toxic logit, and the bias.

    Vectors start along the direction of how much more often toxic texts have a
    subword. Each epoch then picks every text's worst passage and takes Adagrad
    steps on those. Without rows of both kinds all scores are the toxic share."""
    y = np.asarray(toxic, np.float64)
    share = float(np.clip(y.mean() if len(y) else 0.0, 0.01, 0.99))
    prior = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return np.zeros(BUCKETS, np.float32), prior
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    seen = np.ones((2, BUCKETS))
    at = 0
    for piece in slices(batch, 0):
        passages = Passages(piece.column(0))
        for i in range(piece.num_rows):
            a, b = passages.begin[passages.first[i]:passages.first[i] + 1], passages.end[passages.first[i + 1] - 1:passages.first[i + 1]]
            if passages.first[i] < passages.first[i + 1]:
                seen[int(y[at + i])][np.unique(np.concatenate([g[a[0]:b[0]] for g in passages.buckets]))] += 1
        at += piece.num_rows
    lean = np.log(seen[1] / (y.sum() + 2)) - np.log(seen[0] / (len(y) - y.sum() + 2))
    lean *= (seen.sum(0) > 4) * np.sqrt(np.minimum(1, seen.sum(0) / 50))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, WIDTH)).astype(np.float32)
    vectors[:, 0] += np.maximum(lean, 0)
    softmax = rng.normal(0, 0.01, (WIDTH, 2)).astype(np.float32)
    softmax[0] = (-4, 4)
    bias = np.array([1.0, -1.0])
    speed = [np.full_like(vectors, 1e-3), np.full_like(softmax, 1e-3), np.full_like(bias, 1e-3)]
    for _ in range(epochs):
        weights, gap = (vectors @ (softmax[:, 1] - softmax[:, 0])), bias[1] - bias[0]
        grams, label, at = [], [], 0
        for piece in slices(batch, 0):
            passages = Passages(piece.column(0))
            worst, _ = passages.worst(weights, gap)
            for i in np.flatnonzero(worst >= 0):
                grams.append(passages.subwords(worst[i]))
                label.append(y[at + i])
            at += piece.num_rows
        for _ in range(2):
            for part in np.array_split(rng.permutation(len(grams)), max(1, len(grams) // 500)):
                own = [grams[i] for i in part if len(grams[i])]
                truth = np.array([label[i] for i in part if len(grams[i])])
                if not own:
                    continue
                size = np.array([len(g) for g in own])
                flat, owner = np.concatenate(own), np.repeat(np.arange(len(own)), size)
                begin = np.cumsum(size) - size
                mean = np.add.reduceat(vectors[flat], begin) / size[:, None]
                z = mean @ softmax + bias
                p = np.exp(z - z.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                p[np.arange(len(own)), truth.astype(int)] -= 1
                spread = ((p @ softmax.T) / size[:, None])[owner]
                used, same = np.unique(flat, return_inverse=True)
                pull = np.stack([np.bincount(same, spread[:, d], len(used)) for d in range(WIDTH)], 1)
                for value, rows, slope, pace, rate in ((vectors, used, pull, speed[0], 0.03), (softmax, slice(None), mean.T @ p, speed[1], 0.05),
                                                       (bias, slice(None), p.sum(0), speed[2], 0.05)):
                    pace[rows] += slope ** 2
                    value[rows] -= rate * slope / np.sqrt(pace[rows])
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def held_out(doc_id="doc_id"):
    """Rows whose labels no model sees."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on a bounded sample of the labelled rows that aren't held out. A document
    with several labels is toxic if one says so; rows without a label don't count."""
    known = (labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(known), "doc_id")
            .select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], keep: list[str] | None = None) -> DataFrame:
    """Add `score` (0 to 1, higher: likelier toxic) and `predicted` (1 from THRESHOLD on).
    Null and empty texts get the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: pa.Array) -> list:
        _, logit = Passages(texts).worst(*shared.value)
        score = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        return [score, (score >= THRESHOLD).astype(np.int32)]

    return map_texts(docs, "score double, predicted int", work, keep)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all `documents`, learnt from `labels`."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, fit_on_labels(docs, read_table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
