"""Secret scan: patterns, and a linear-chain conditional random field beside them.

The patterns find assigned values, cloud access keys and long hexadecimal runs.
The field tags every token of a text as the beginning of a secret, inside one, or
outside, from its shape, its neighbours and the file it stands in; Viterbi finds the
best tags, in blocks that overlap. It learns from what the patterns find in a bounded
sample, and so recognises secrets in the same surroundings whose names, separators or
characters no pattern lists.
"""

from __future__ import annotations

import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.texts import MULTIPLIER, NOT_SPACE, Words, map_texts, mix, text_bytes
from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table

#: Kind, pattern, the group that must be long enough, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["field"]
#: Equal to the pattern of the same name with its least length, but skips short runs faster.
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")

#: The patterns on UTF-8 bytes, where they match as they do in text; the field learns from their finds.
_ASSIGN, _ACCESS = (re.compile(p.pattern.encode(), re.I if p.flags & re.I else 0) for _, p, _, _ in PATTERNS[:2])
_HEX_BYTES = re.compile(_LONG_HEX.pattern.encode())
#: Characters of the random values that stand in for assigned ones in half of the examples.
_MARKS = "!@#$%^&*?~_-+/|."
_ALPHABETS = (string.digits + string.ascii_letters, string.digits + string.ascii_letters + _MARKS, string.digits + string.ascii_lowercase + _MARKS)
#: Tokens are runs of anything but white space and these.
DELIMITERS = b"\"'`:=,;()[]{}<>"
_TOKEN = NOT_SPACE & ~np.isin(np.arange(256), list(DELIMITERS))
_BYTE = np.arange(256)
_DIGIT, _UPPER, _LOWER = ((_BYTE >= a) & (_BYTE <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
_HEX = _DIGIT | (_BYTE >= 97) & (_BYTE <= 102)
_FOREIGN = _BYTE > 127
_CLASS = (_DIGIT + 2 * _UPPER + 3 * _LOWER + 4 * _FOREIGN).astype(np.uint8)
#: Tells apart what stands between two tokens: the sum of these values of its delimiters.
_GAP = np.zeros(256, np.uint16)
_GAP[list(DELIMITERS)] = [(i + 1) ** 4 % 65521 for i in range(len(DELIMITERS))]
_LENGTHS = [3, 5, 7, 9, 12, 16, 20, 28, 40, 64, 128, 512]

FEATURES = 1 << 13
#: Columns of features that name neighbouring words.
_NAMES = [6, 7, 8, 9, 12]
#: Tokens that are decoded at once, and those read before and behind them.
BLOCK, MARGIN = 96, 16
#: Texts of the training sample, those with the smallest hashes; examples of each kind, and their tokens.
SAMPLE_ROWS, SAMPLE_EXAMPLES, EXAMPLE_TOKENS = 20_000, 1000, 64


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """start, index of the kind, end of each pattern's leftmost matches that don't overlap, in order."""
    spans = []
    for k, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append((m.start(), k, m.end()))
    return sorted(spans)


def read_tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The tokens of some texts, and a row of hashed features for each: its own shape, the words
    around it, what stands between them, and the file's."""
    words = Words(texts, _TOKEN, fold=True)
    n = len(words.hash)
    if not n:
        return words, np.empty((0, 0), np.uint16)
    data, cuts = np.append(words.data, np.uint8(0)), np.stack([words.start, words.end], 1).ravel()
    count = lambda flags: np.add.reduceat(flags, cuts, dtype=np.int64)
    digits, upper, lower, foreign, hexes = (count(flag[data])[::2] for flag in (_DIGIT, _UPPER, _LOWER, _FOREIGN, _HEX))
    kinds = _CLASS[data]
    turns = count(np.append(False, kinds[1:] != kinds[:-1]))[::2]
    length = words.end - words.start
    size = np.searchsorted(_LENGTHS, length)
    marks = length - digits - upper - lower - foreign
    shape = (digits > 0) + 2 * (upper > 0) + 4 * (lower > 0) + 8 * (marks > 0) + 16 * (foreign > 0)

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        """The value of the token `step` places on; 1 where the text has none."""
        out = np.ones(n, np.uint64)
        a, b = (slice(step, None), slice(None, -step)) if step > 0 else (slice(None, step), slice(-step, None))
        out[b] = np.where(words.row[a] == words.row[b], values[a], np.uint64(1))
        return out

    gap = count(_GAP[data])[1::2].astype(np.uint64)
    before, last = beside(gap, -1), beside(words.hash, -1)
    _, offsets = text_bytes(texts)
    code = np.flatnonzero(np.isin(words.data, list(b"{=;")))
    is_code = np.diff(np.searchsorted(code, offsets)) > 0
    found = [(shape, size), (size,), (digits * 5 // length, shape), (turns * 6 // length, size), (hexes == length, size), (shape, before),
             (last,), (beside(words.hash, -2),), (beside(words.hash, -3),), (beside(words.hash, 1),), (before,), (np.where(beside(words.hash, 1) == 1, 1, gap),),
             (last, before), (is_code[words.row], shape), (np.log2(np.diff(offsets) + 1).astype(int)[words.row] // 3,), (np.zeros(n, int),)]
    out = np.empty((n, len(found)), np.uint16)
    for i, parts in enumerate(found):
        value = np.full(n, i + 1, np.uint64)
        for part in parts:
            value = mix(value * np.uint64(MULTIPLIER) + part.astype(np.uint64))
        out[:, i] = value % np.uint64(FEATURES)
    return words, out


class Field:
    """Weights of features by tag (outside, begin, inside), and of one tag behind another."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps
        #: The most that a token's tag can gain by its steps, against staying outside.
        self.gain = steps[:, 1:].max() + max(0.0, steps[1:, 0].max() - steps[0, 0]) - steps[0, 0]

    def tags(self, row: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The best tag of each token, by Viterbi over blocks with a margin on either side."""
        n, tags = len(row), np.zeros(len(row), np.int8)
        if not n:
            return tags
        scores = np.concatenate([self.weights[found[i:i + 4096]].sum(1) for i in range(0, n, 4096)])
        # Where no token could gain by leaving the outside, the best tags are all outside.
        able = np.append(0, np.cumsum(scores[:, 1:].max(1) - scores[:, 0] + self.gain >= 0))
        begin = np.arange(0, n, BLOCK)
        begin = begin[able[np.minimum(begin + BLOCK + MARGIN, n)] > able[np.maximum(begin - MARGIN, 0)]]
        for i in range(0, len(begin), 512):
            at = begin[i:i + 512, None] + np.arange(-MARGIN, BLOCK + MARGIN)
            real = (at >= 0) & (at < n)
            at = np.clip(at, 0, n - 1)
            score = np.where(real[..., None], scores[at], [0, -1e9, -1e9])
            fresh = np.ones(at.shape, bool)
            fresh[:, 1:] = row[at[:, 1:]] != row[at[:, :-1]]
            best, back = score[:, 0] + [0, 0, -1e9], np.zeros((*at.shape, 3), np.int8)
            for t in range(1, at.shape[1]):
                # A new text begins as if behind an outside token, whatever the last text's tag.
                ways = best[:, :, None] + np.where(fresh[:, t, None, None], self.steps[:1], self.steps)
                back[:, t], best = ways.argmax(1), ways.max(1) + score[:, t]
            tag, each = best.argmax(1), np.arange(len(at))
            for t in range(at.shape[1] - 1, MARGIN - 1, -1):
                if t < MARGIN + BLOCK:
                    tags[at[real[:, t], t]] = tag[real[:, t]]
                tag = back[each, t, tag]
        return tags

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """The secrets of each text, as code points, end exclusive."""
        words, found = read_tokens(texts)
        tags = self.tags(words.row, found)
        out = [[] for _ in range(len(texts))]
        inside = np.flatnonzero(tags)
        if not len(inside):
            return out
        follows = (tags[inside[1:]] == 2) & (np.diff(inside) == 1) & (np.diff(words.row[inside]) == 0)
        first, last = inside[np.append(True, ~follows)], inside[np.append(~follows, True)]
        _, offsets = text_bytes(texts)
        for i in np.unique(words.row[first]).tolist():
            here = words.row[first] == i
            points = np.append(0, np.cumsum((words.data[offsets[i]:offsets[i + 1]] & 0xC0) != 0x80))
            out[i] = list(zip(points[words.start[first[here]] - offsets[i]].tolist(), points[words.end[last[here]] - offsets[i]].tolist()))
        return out


def fit(examples: list[tuple[np.ndarray, np.ndarray]], epochs: int = 60) -> Field | None:
    """Maximum likelihood by Adagrad over all examples (features and tags of neighbouring tokens) at once; none without a secret among them."""
    if not any((tags == 1).any() for _, tags in examples):
        return None
    size = max(len(t) for _, t in examples)
    n, width = len(examples), examples[0][0].shape[1]
    x, y, real = np.zeros((n, size, width), np.int64), np.zeros((n, size), np.int64), np.zeros((n, size), bool)
    for i, (f, t) in enumerate(examples):
        x[i, :len(t)], y[i, :len(t)], real[i, :len(t)] = f, t, True
    weights, steps = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    pace, step_pace = np.full_like(weights, 1e-2), np.full_like(steps, 1e-2)
    ban = np.zeros((3, 3))
    ban[0, 2] = -1e9
    lse = lambda v, axis: v.max(axis) + np.log(np.exp(v - np.expand_dims(v.max(axis), axis)).sum(axis))
    for _ in range(epochs):
        score, move = sum(weights[x[..., i]] for i in range(width)), steps + ban
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + [0, 0, -1e9]
        for j in range(1, size):
            ahead[:, j] = np.where(real[:, j, None], lse(ahead[:, j - 1, :, None] + move, 1) + score[:, j], ahead[:, j - 1])
        for j in range(size - 2, -1, -1):
            behind[:, j] = np.where(real[:, j + 1, None], lse(move + (score[:, j + 1] + behind[:, j + 1])[:, None], 2), 0)
        total = lse(ahead[:, -1], 1)[:, None, None]
        gap = np.where(real[..., None], np.exp(np.minimum(ahead + behind - total, 0)) - np.eye(3)[y], 0)
        pull = np.stack([np.bincount(x.ravel(), np.repeat(gap[..., t].ravel(), width), FEATURES) for t in range(3)], 1) / n + 1e-4 * weights
        both = np.exp(np.minimum(ahead[:, :-1, :, None] + move + (score + behind)[:, 1:, None] - total[..., None], 0)) * real[:, 1:, None, None]
        step_pull = both.sum((0, 1))
        np.add.at(step_pull, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), -1)
        for value, slope, speed in ((weights, pull, pace), (steps, step_pull / n, step_pace)):
            speed += slope ** 2
            value -= 0.3 * slope / np.sqrt(speed)
    return Field(weights.astype(np.float32), steps + ban)


def _taught(text: bytes) -> tuple[bytes, list[tuple[int, int]]]:
    """A text and the places of its secrets. Half of the texts get random values in place of the
    assigned ones, so that the field isn't tied to the characters and lengths that the patterns know."""
    rng = random.Random(zlib.crc32(text))
    change, pieces, spans, at, size = rng.random() < 0.5, [], [], 0, 0
    for m in _ASSIGN.finditer(text):
        a, b = m.span(2)
        if b - a >= PATTERNS[0][3]:
            value = "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.randrange(8, 40))).encode() if change else text[a:b]
            pieces += [text[at:a], value]
            spans.append((size + a - at, size + a - at + len(value)))
            at, size = b, spans[-1][1]
    text = b"".join([*pieces, text[at:]])
    spans += [m.span() for m in _ACCESS.finditer(text) if m.end() - m.start() >= PATTERNS[1][3]]
    return text, spans + [m.span() for m in _HEX_BYTES.finditer(text)]


def examples_of(texts: pa.Array) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Of each text, a run of tokens with a secret and one without, if it has them, with the tags
    that the patterns give the tokens. Half of the texts hide the neighbouring words, so that the
    field also learns to do without names that it knows."""
    taught = [_taught((t or "").encode()) for t in texts.to_pylist()]
    texts = pa.array([t for t, _ in taught], pa.binary()).cast(pa.string())
    words, found = read_tokens(texts)
    _, offsets = text_bytes(texts)
    edges, out = np.searchsorted(words.row, np.arange(len(texts) + 1)), []
    for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        tags = np.zeros(b - a, np.int8)
        for x, y in sorted(taught[i][1]):
            x, y = np.searchsorted(words.end[a:b], offsets[i] + x, side="right"), np.searchsorted(words.start[a:b], offsets[i] + y)
            if y > x and not tags[x]:
                tags[x], tags[x + 1:y] = 1, 2
        runs = np.arange(0, b - a, EXAMPLE_TOKENS)
        secret = np.add.reduceat(tags > 0, runs, dtype=int) > 0 if b > a else np.zeros(0, bool)
        picked = []
        for some in (runs[secret], runs[~secret]):
            if len(some):
                # Any of them, but the same one when the task runs again.
                x = int(some[int(words.hash[a] >> np.uint64(1)) % len(some)])
                cut = tags[x:x + EXAMPLE_TOKENS].copy()
                cut[0] = min(cut[0], 1)  # a secret that is cut begins anew
                seen = found[a + x:a + x + len(cut)].copy()
                if words.hash[a] & np.uint64(1):
                    seen[:, _NAMES] = mix(seen[:, _NAMES] + words.hash[a]) % np.uint64(FEATURES)
                picked.append((seen, cut))
        out.append(picked)
    return out


def smallest(share: float, *columns: str) -> F.Column:
    """Whether a row is among this share of all rows, by the whole 64 bits of its hash."""
    return F.xxhash64(*columns) <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))


def fit_on_sample(docs: DataFrame) -> Field | None:
    """Fit on about SAMPLE_ROWS texts and at most SAMPLE_EXAMPLES runs of tokens with a secret and as many without."""
    sample = docs.where(smallest(SAMPLE_ROWS / max(1, docs.count()), "doc_id", "text")).select("text")

    def work(texts: pa.Array) -> list:
        return [pa.array([[{"secret": bool(t.any()), "found": f.tobytes(), "tags": t.tobytes()} for f, t in x] for x in examples_of(texts)],
                         pa.list_(pa.struct([("secret", pa.bool_()), ("found", pa.binary()), ("tags", pa.binary())])))]

    examples = map_texts(sample, "example array<struct<secret:boolean,found:binary,tags:binary>>", work, []).select(F.inline("example"))
    # Written, so that texts are read for them once and not for each of the steps below.
    folder = new_scratch_dir(docs.sparkSession, "secret-examples")
    examples.write.parquet(folder)
    examples, rows = docs.sparkSession.read.schema(examples.schema).parquet(folder), []
    for secret, n in sorted(examples.groupBy("secret").count().collect()):
        # Twice as many as are needed pass, so that tasks send few rows that the limit then drops.
        rows += examples.where(F.col("secret") == secret).where(smallest(2 * SAMPLE_EXAMPLES / n, "found")).orderBy(
            F.xxhash64("found"), "found").limit(SAMPLE_EXAMPLES).collect()
    tags = [np.frombuffer(r["tags"], np.int8) for r in rows]
    return fit([(np.frombuffer(r["found"], np.uint16).reshape(len(t), -1), t) for r, t in zip(rows, tags)])


def text_spans(texts: pa.Array, field: Field | None) -> list[list[tuple[int, int, int]]]:
    """start, index of the kind, end of each text's secrets, in order; the field's where no pattern's lies."""
    out = [pattern_spans(t or "") for t in texts.to_pylist()]
    for i, more in enumerate(field.spans(texts) if field else []):
        if more:
            starts, ends = [a for a, _, _ in out[i]], np.maximum.accumulate([0, *[b for _, _, b in out[i]]])
            free = ends[np.searchsorted(starts, [b for _, b in more])] <= [a for a, _ in more]
            out[i] = sorted(out[i] + [(a, len(PATTERNS), b) for (a, b), ok in zip(more, free) if ok])
    return out


def find_secrets(docs: DataFrame, field: Field | None, keep: list[str] | None = None) -> DataFrame:
    """Add `secrets`: structs of kind, start and end (code points, end exclusive), by start, then kind.

    The field's spans (kind `field`) are added where no pattern's span lies.
    Null and empty texts have none. An input column named secrets is replaced."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def work(texts: pa.Array) -> list:
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in text_spans(texts, field)], pa.list_(span))]

    return map_texts(docs, "secrets array<struct<kind:string,start:long,end:long>>", work, keep)


def redact(docs: DataFrame, field: Field | None, mark: str = "[SECRET]") -> DataFrame:
    """The same columns, with every secret in `text` replaced by a mark. Texts without one, null too, stay as they are."""

    def blank(text, spans):
        out, at = [], 0
        for a, _, b in spans:
            if a >= at:
                out += [text[at:a], mark]
            at = max(at, b)
        return "".join([*out, text[at:]])

    def work(texts: pa.Array) -> list:
        return [pa.array([blank(t, s) if s else t for t, s in zip(texts.to_pylist(), text_spans(texts, field))], pa.string())]

    return map_texts(docs, "text string", work).select(*[f"`{c}`" for c in docs.columns])


def _count(kind: str) -> F.Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every one of `documents`: counts by pattern, and all spans as text."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, fit_on_sample(docs), ["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"] != "field")
    line = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                        F.sha2(line(base), 256).alias("base_sha256"), line("secrets").alias("spans"))
