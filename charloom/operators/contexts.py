"""Characters that follow contexts of several characters: counts, look-up and draws.

A character of a text follows up to k contexts: the 0, 1, ... k characters directly
before it, as far as the text reaches back. One pass over the texts counts all of
them. A task reduces its texts to the distinct longest contexts with their next
characters, slice by slice; all shorter contexts come from these.

Completions look up the longest ending of a text that the table knows. A table within
a size bound goes to every task as a tree of endings, and a task draws all characters
of its requests. A larger one stays a Spark table: all requests then take one
character at a time from a join. Both ways draw the same characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charloom.functions import kernels
from charloom.functions.random import DEFAULT_SEED
from charloom.operators.generate import COUNT_REQUESTS_PER_TASK, TOKEN_TAG, complete_by_steps, spread_requests
from charloom.operators.sequences import _encoded
from charloom.operators.vocab import Vocabulary
from charloom.session import new_scratch_dir

CONTEXT_LENGTH = 5
#: Rows (context, next character) of a table that is sent to the tasks whole, at 10 to 25 bytes each.
SENT_ROWS = 12_000_000
#: Distinct rows (longest context, next character) that a task gathers before it passes them on.
HELD_ROWS = 1_000_000


def distinct_rows(columns: list[np.ndarray], base: int, *counts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct rows of some columns of numbers below `base`, and the sums of
    `counts` over equal rows, or without any how often each row occurs."""
    if base ** len(columns) < 2 ** 63:
        code = np.zeros(len(columns[0]), np.int64)
        for column in columns:
            code = code * base + column
        # Without the inverse, NumPy sorts the codes alone, which is several times faster.
        code, row = np.unique(code, return_inverse=bool(counts), return_counts=not counts)
        out = [code // base ** j % base for j in range(len(columns) - 1, -1, -1)]
    else:
        rows, row = np.unique(np.stack(columns, axis=1), axis=0, return_inverse=bool(counts), return_counts=not counts)
        out = list(rows.T)
    if not counts:
        return out, [row]
    return out, [np.bincount(row.ravel(), n, minlength=len(out[0])).astype(np.int64) for n in counts]


def _text_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the texts, and how many characters of its text lie before it."""
    place = np.arange(offsets[-1] - offsets[0])
    return place, place - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))


def _window_positions(block: int):
    """The targets of tiled windows, with the characters before them in their window."""
    def positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, start, _ = kernels.window_layout(np.diff(offsets), block, block)
        first = (offsets[:-1] - offsets[0])[row] + start
        back = np.tile(np.arange(1, block + 1), len(first))
        return np.repeat(first, block) + back, back
    return positions


def count_contexts(docs: DataFrame, vocab: Vocabulary, k: int = CONTEXT_LENGTH, block: int | None = None,
                   keys: list[str] | None = None, text: str = "text") -> DataFrame:
    """`keys..., context, next_char, n, n_first`: how often each character follows each context.

    Contexts have 0 to k characters and stay within a text, or within a tiled window of
    `block` characters if that is given (then only the windows' targets are counted).
    n_first counts the places where the context reaches back to the very start. For
    contexts of k characters it isn't known and counts all. Null texts count as empty."""
    keys = list(keys or [])
    source = docs.select(*keys, text)
    positions = _window_positions(block) if block else _text_positions
    base = vocab.size + 1
    chars = pa.array(vocab.chars, pa.string())

    def longest(ids, place, back, group):
        # One column for each character from k places back, as its id plus 1, and 0 before the start.
        return [group, *[np.where(back >= j, ids[place - np.minimum(j, back)] + 1, 0) for j in range(k, 0, -1)], ids[place]]

    def merged(held, limit):
        columns, counts = zip(*held)
        return distinct_rows([np.concatenate(c) for c in zip(*columns)], limit, np.concatenate(counts))

    def all_lengths(columns, n, limit):
        for j in range(k + 1):
            near = columns[k + 1 - j:]
            whole = near[0] > 0 if j else np.ones(len(n), bool)
            first = np.where(columns[k - j] == 0, n, 0) if j < k else n
            rows, counts = distinct_rows([c[whole] for c in (columns[0], *near)], limit, n[whole], first[whole])
            letters = chars.take(pa.array(np.stack(rows[1:-1], axis=1).ravel() - 1 if j else np.empty(0, np.int64)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows[0]) + 1, dtype=np.int32) * j), letters)
            yield rows[0], [pc.binary_join(lists, ""), chars.take(pa.array(rows[-1])), *map(pa.array, counts)]

    def run(batches):
        held, size = [], 0
        table = sample = None
        limit = base

        def passed_on():
            columns, (n,) = merged(held, limit)
            for of, found in all_lengths(columns, n, limit):
                own = [c.combine_chunks().take(sample.take(pa.array(of))) for c in table.columns] if keys else []
                yield pa.RecordBatch.from_arrays([*own, *found], [*keys, "context", "next_char", "n", "n_first"])

        for batch in batches:
            group = np.zeros(batch.num_rows, np.int64)
            if keys and batch.num_rows:
                # Rows with equal keys are counted together.
                table = pa.Table.from_batches([batch.select(keys)])
                names = pc.binary_join_element_wise(*[pc.fill_null(c.cast(pa.string()), "\0") for c in table.columns], "\1")
                names = names.combine_chunks().dictionary_encode()
                group = names.indices.to_numpy().astype(np.int64)
                sample = pa.array(np.unique(group, return_index=True)[1])
                limit = max(base, len(sample))
            row = 0
            for piece in kernels.text_slices([batch], text):
                ids, offsets = _encoded(piece, text, vocab.code_points)
                place, back = positions(offsets)
                if len(place):
                    of = group[row + np.searchsorted(offsets, place, side="right") - 1] if keys else np.zeros(len(place), np.int64)
                    columns, (n,) = distinct_rows(longest(ids.astype(np.int64), place, back, of), limit)
                    held.append((columns, n))
                    size += len(n)
                row += piece.num_rows
                if size > 2 * HELD_ROWS:
                    columns, (n,) = merged(held, limit)
                    held, size = [(columns, n)], len(n)
                    if size > HELD_ROWS:
                        yield from passed_on()
                        held, size = [], 0
            if keys and held:
                # Groups are numbered within a batch.
                yield from passed_on()
                held, size = [], 0
        if held:
            yield from passed_on()

    schema = T.StructType([*[source.schema[c] for c in keys], T.StructField("context", T.StringType()),
                           T.StructField("next_char", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("n_first", T.LongType())])
    return source.mapInArrow(run, schema).groupBy(*keys, "context", "next_char").agg(
        F.sum("n").alias("n"), F.sum("n_first").alias("n_first"))


def followers(counts: DataFrame) -> DataFrame:
    """`context, followers`: the characters that follow each context with their counts, in code-point order."""
    return counts.groupBy("context").agg(F.array_sort(F.collect_list(F.struct("next_char", "n"))).alias("followers"))


class EndingTree:
    """A table of contexts in tasks: from a text's last character backwards, each known
    longer ending is a child. Nodes are numbered in the order of their edges
    (parent * V + character), so that a sorted array finds a child."""

    def __init__(self, rows: pa.Table, vocab: Vocabulary):
        """rows: context, next_char, n, each pair once, with every ending of a context.

        Contexts are added by length, each below the node of its shorter ending, and
        decoded in slices, so that building takes little more than the rows."""
        self.vocab_size = vocab.size
        # One more edge that no text has, for searches that end behind the last.
        self.edges = np.array([np.iinfo(np.int64).max])
        next_ids, counts, begins, n_rows = [], [], [], 0
        length = pc.utf8_length(rows.column("context"))
        for j in range((pc.max(length).as_py() or 0) + 1):
            edges, following, n = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for piece in kernels.text_slices(rows.filter(pc.equal(length, j)).to_batches(), "context"):
                points, _, _ = kernels.text_code_points(piece.column("context"))
                last = kernels.lookup_ids(vocab.code_points, points)[0].reshape(piece.num_rows, j)[:, ::-1].astype(np.int64)
                edges.append(self.longest(last[:, :-1]) * vocab.size + last[:, -1] if j else np.zeros(piece.num_rows, np.int64))
                points, _, _ = kernels.text_code_points(piece.column("next_char"))
                following.append(kernels.lookup_ids(vocab.code_points, points)[0])
                n.append(piece.column("n").to_numpy())
            edge, next_id = np.concatenate(edges), np.concatenate(following)
            order = np.lexsort((next_id, edge))
            edge, begin = np.unique(edge[order], return_index=True)
            next_ids.append(next_id[order].astype(np.min_scalar_type(vocab.size)))
            counts.append(np.concatenate(n)[order])
            begins.append((begin + n_rows).astype(np.uint32))
            n_rows += len(order)
            if j:
                self.edges = np.concatenate([self.edges[:-1], edge, self.edges[-1:]])
        self.next_id = np.concatenate(next_ids)
        self.running = np.append(0, np.cumsum(np.concatenate(counts)))
        self.begin = np.append(np.concatenate(begins), np.uint32(n_rows))

    def longest(self, last: np.ndarray) -> np.ndarray:
        """The node of each text's longest known ending. Row i of `last` holds a text's last ids, the last one first, then -1."""
        node, going = np.zeros(len(last), np.int64), np.arange(len(last))
        for ids in last.T:
            going = going[ids[going] >= 0]
            edge = node[going] * self.vocab_size + ids[going]
            at = np.searchsorted(self.edges, edge)
            found = self.edges[at] == edge
            going = going[found]
            node[going] = at[found] + 1
        return node

    def draw(self, last: np.ndarray, u: np.ndarray) -> np.ndarray:
        """A next id for each text, by uniform numbers u in [0, 1)."""
        node = self.longest(last)
        begin = self.running[self.begin[node]]
        place = begin + (u * (self.running[self.begin[node + 1]] - begin)).astype(np.int64)
        return self.next_id[np.searchsorted(self.running, place, side="right") - 1]


def _complete_task(tree, vocab: Vocabulary, k: int, seed: int):
    def run(batches):
        for batch in batches:
            key, n_new = (batch.column(c).to_numpy().astype(np.int64) for c in ("request_id", "n_new"))
            points, offsets, _ = kernels.text_code_points(batch.column("prompt"))
            ids, _ = kernels.lookup_ids(vocab.code_points, points)
            back = offsets[1:, None] - np.arange(1, k + 1)
            last = np.where(back >= offsets[:-1, None], ids[np.maximum(back, 0)] if len(ids) else -1, -1).astype(np.int64)
            ends = np.cumsum(n_new)
            out = np.zeros(n_new.sum(), np.int64)
            active, step = np.flatnonzero(n_new > 0), 0
            while len(active):
                u = kernels.key_uniform(seed, TOKEN_TAG, key[active], np.full(len(active), step))
                drawn = tree.value.draw(last[active], u)
                last[active] = np.column_stack([drawn, last[active, :-1]])
                out[(ends - n_new)[active] + step] = drawn
                step += 1
                active = active[n_new[active] > step]
            texts = [p + "".join(map(chr, vocab.code_points[out[a:b]].tolist()))
                     for p, a, b in zip(batch.column("prompt").to_pylist(), ends - n_new, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("request_id"), pa.array(texts, pa.string()), batch.column("n_new")],
                                             ["request_id", "completion", "n_new"])
    return run


def _draw_from_followers(step: int, seed: int):
    """Draw one character for each request from the followers of its longest ending."""
    def run(batches):
        for batch in batches:
            lists = batch.column("followers")
            begin = lists.offsets.to_numpy()
            chars, counts = lists.values.flatten()
            running = np.append(0, np.cumsum(counts.to_numpy()))
            u = kernels.key_uniform(seed, TOKEN_TAG, batch.column("request_id").to_numpy(), np.full(batch.num_rows, step))
            first = running[begin[:-1]]
            place = first + (u * (running[begin[1:]] - first)).astype(np.int64)
            drawn = chars.take(pa.array(np.searchsorted(running, place, side="right") - 1))
            yield pa.RecordBatch.from_arrays([*batch.select(["request_id", "tail", "n_new"]).columns, drawn],
                                             ["request_id", "tail", "n_new", "next_char"])
    return run


def _complete_by_joins(accepted: DataFrame, counts: DataFrame, k: int, seed: int) -> DataFrame:
    """All requests take one character at a time from a join with the table of contexts."""
    spark = accepted.sparkSession
    path = new_scratch_dir(spark, "followers")
    followers(counts).write.parquet(path)
    table = spark.read.parquet(path)

    def take_step(current: DataFrame, step: int) -> DataFrame:
        endings = F.transform(F.sequence(F.lit(0), F.char_length("tail")), lambda j: F.right(F.col("tail"), j))
        longest = current.withColumn("context", F.explode(endings)).join(table, "context").groupBy("request_id").agg(
            F.max_by(F.struct("tail", "n_new", "followers"), F.char_length("context")).alias("found"))
        return longest.select("request_id", "found.*").mapInArrow(
            _draw_from_followers(step, seed), "request_id long, tail string, n_new int, next_char string")

    return complete_by_steps(accepted, k, take_step)


def complete_with_contexts(accepted: DataFrame, counts: DataFrame, vocab: Vocabulary, k: int = CONTEXT_LENGTH,
                           seed: int = DEFAULT_SEED, sent_rows: int = SENT_ROWS) -> DataFrame:
    """`request_id, completion, n_new` for requests `request_id, prompt, n_new`.

    Each added character is drawn from those that follow the longest ending, of at most
    k characters, of the text so far that `counts` (context, next_char, n) knows; every
    counted place weighs the same. The empty context must be among them. `counts` is read
    several times, so it should be a written table. Up to `sent_rows` rows it is sent to
    the tasks, beyond that it is joined at each step, with the same result."""
    n_rows = counts.count()
    if not n_rows:
        if accepted.where("n_new > 0").isEmpty():
            return accepted.select("request_id", F.col("prompt").alias("completion"), "n_new")
        raise ValueError("no text to draw characters from")
    if n_rows > sent_rows:
        return _complete_by_joins(accepted, counts, k, seed)
    tree = accepted.sparkSession.sparkContext.broadcast(EndingTree(counts.select("context", "next_char", "n").toArrow(), vocab))
    return spread_requests(accepted.select("request_id", "prompt", "n_new"), COUNT_REQUESTS_PER_TASK).mapInArrow(
        _complete_task(tree, vocab, k, seed), "request_id long, completion string, n_new int")
