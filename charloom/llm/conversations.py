"""Repair of broken conversations: blank, repeated and cut-off turns, and roles out of order.

Turns are first shuffled without their texts, as a role, two flags and a digest. A task
finds each conversation's cheapest edits from these few bytes a turn. The edits then
meet the turns in order, and the texts stream past them, so that no task holds a
conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from charloom.llm.repair_paths import CHAT, DELETE, INSERT, KEEP, Grammar, cheapest_repairs

SPACES = " \t\n\x0b\f\r"
#: Turns that a task repairs at once; a longer conversation is repaired by itself.
STEP_TURNS = 20_000
#: Pairs of neighbouring roles, by first letter, that follow one another rightly.
GOOD_PAIRS = ("su", "ua", "au")
REPORT = T.StructType([T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [T.StructField("audit", T.StringType())])


def is_blank(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACES)) == ""


def is_truncated(text: Column) -> Column:
    """The last character that isn't white space doesn't end a sentence."""
    return ~F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).isin(".", "!", "?")


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join batches, sorted by their first column, into tables of `rows` rows or more that cut no group of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = pc.rank(batch.column(0), null_placement="at_start", tiebreaker="dense").to_numpy()
        last = int(np.flatnonzero(key == key[-1])[0])
        continues = held and held[-1].column(0)[-1].as_py() == batch.column(0)[0].as_py()
        if held and sum(b.num_rows for b in held) + last >= rows and not (last == 0 and continues):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _reports(turns: pa.Table, grammar: Grammar) -> pa.RecordBatch:
    """One row for each conversation: what is wrong with it, and the edits that mend it."""
    conversation = pc.rank(turns.column("conv_id").combine_chunks(), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64) - 1
    first = np.flatnonzero(np.diff(conversation, prepend=-1))
    count = len(first)

    def per_conversation(marks: np.ndarray) -> np.ndarray:
        return np.bincount(conversation[marks], minlength=count)

    digest = np.frombuffer(b"".join(turns.column("digest").to_pylist()), "<u8").reshape(-1, 2)
    order = np.lexsort((digest[:, 1], digest[:, 0], conversation))
    same = (np.diff(conversation[order]) == 0) & (np.diff(digest[order].view(np.int64), axis=0) == 0).all(axis=1)
    blank, cut = (turns.column(c).to_numpy() for c in ("blank", "truncated"))
    repeated = np.zeros(len(blank), bool)
    repeated[order[1:][same]] = True
    repeated &= ~blank
    cut = cut & ~blank & ~repeated

    initial = np.array(turns.column("initial").to_pylist(), dtype=object)
    good = np.isin((initial[:-1] + initial[1:]).astype(str), GOOD_PAIRS)
    illegal = np.append(~good & (np.diff(conversation) == 0), False)

    known = turns.column("turn").is_valid().to_numpy()
    turn, of = turns.column("turn").drop_null().to_numpy(), conversation[known]
    gaps = np.zeros(count, np.int64)
    if len(turn):
        begins = np.diff(of, prepend=-1) != 0
        ends = np.append(begins[1:], True)
        distinct = np.bincount(of[begins | (np.diff(turn, prepend=turn[0]) != 0)], minlength=count)
        gaps[of[begins]] = turn[ends] - turn[begins] + 1 - distinct[of[begins]]

    found = cheapest_repairs(grammar, np.diff(np.append(first, len(conversation))), initial, blank | repeated, cut)
    return pa.RecordBatch.from_arrays(
        [turns.column("conv_id").combine_chunks().take(pa.array(first)), pa.array(gaps), pa.array(per_conversation(blank)),
         pa.array(per_conversation(repeated)), pa.array(per_conversation(cut)), pa.array(per_conversation(illegal)),
         pa.array([f[0] for f in found], pa.int64()), pa.array([f[1].decode() for f in found], pa.string()),
         pa.array([f[2] for f in found], pa.list_(pa.string()))],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Carry out each report's edits on the turns that follow it. Yields lists of result rows."""
    conversation, audit, roles, place, step = None, "", iter(()), 0, 0

    def inserted():
        """The turns that come before the next edit of a turn, or at the end."""
        nonlocal place, step
        while audit[step:step + 1] == INSERT:
            place, step = place + 1, step + 1
            yield conversation, place, INSERT, next(roles), "", None

    for batch in batches:
        out = []
        for conv_id, role, text, report in zip(*(column.to_pylist() for column in batch.columns)):
            out += inserted()
            if report is not None:
                roles = iter(report.pop("roles"))
                conversation, audit, place, step = conv_id, report["audit"], 0, 0
                out.append((conversation, 0, None, None, None, report))
                continue
            edit, step = audit[step], step + 1
            if edit != DELETE:
                place += 1
                out.append((conversation, place, edit, role if edit == KEEP else next(roles), text, None))
        yield out
    yield list(inserted())


def repair_conversations(turns: DataFrame, grammar: Grammar = CHAT) -> DataFrame:
    """Repair each conversation of `conv_id, turn, role, text` at the least cost.

    Returns `conv_id, place, edit, role, text, report`. Place 0 of each conversation
    holds its report (and nothing else); places from 1 hold its repaired turns, where
    edit is K for a kept turn, R for one with a new role and I for an inserted one. A
    conversation's rows stand together and in order within a partition.

    The report counts missing turn numbers (gaps), turns by their first fault (blank,
    duplicate of an earlier one, truncated) and neighbours whose roles don't follow one
    another (illegal). It gives the cost and the audit, the letters of all edits in order,
    with D for a deleted turn. Of equally cheap audits the least in ASCII order is taken.

    Turns are read by number (nulls first), then role, then text. Null roles and texts count as
    empty; an empty role can't be kept. Other columns are ignored. Memory in a task grows
    with the turns of the longest conversation, not with its text."""
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    clean = clean.withColumn("digest", digest)
    order = ["conv_id", "turn", "role", "digest"]
    brief = clean.select(*order, F.substring("role", 1, 1).alias("initial"), is_blank(F.col("text")).alias("blank"),
                         is_truncated(F.col("text")).alias("truncated"))
    key = clean.schema["conv_id"]

    def plan(batches):
        for table in whole_groups(batches, STEP_TURNS):
            yield _reports(table, grammar)

    reports = brief.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        plan, T.StructType([key, *REPORT, T.StructField("roles", T.ArrayType(T.StringType()))]))
    headed = reports.select("conv_id", F.struct(*reports.columns[1:]).alias("report")).unionByName(
        clean, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("report").isNull(), *order[1:]).select("conv_id", "role", "text", "report")
    result = T.StructType([key, *T.StructType.fromDDL("place long, edit string, role string, text string"),
                           T.StructField("report", REPORT)])

    def edit(batches):
        schema = to_arrow_schema(result)
        for rows in _edited(batches):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return headed.mapInArrow(edit, result)
