"""Repair of made-up broken conversations, against a search that tries all edits by cost."""

import heapq
import random

import numpy as np
import pytest

from charloom.llm import conversations
from charloom.llm.repair_paths import CHAT, Grammar, cheapest_repairs

#: Between user and assistant any number of tool turns: a renamed turn can be one of two.
WITH_TOOLS = Grammar(({"s": 1, "u": 2}, {"u": 2}, {"a": 3, "t": 4}, {"u": 2}, {"a": 3, "t": 4}), (0, 3),
                     ("user", "assistant", "tool"))
TURNS = "conv_id long, turn long, role string, text string, report string, place string"


def cheapest(grammar, turns):
    """Cost and audit of (initial, must go, truncated) turns, by trying edits in order of cost and audit."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, s = heapq.heappop(heap)
        if i == len(turns) and s in grammar.final:
            return cost, audit.encode()
        if (i, s) in seen:
            continue
        seen.add((i, s))
        steps = grammar.steps[s]
        for filler in grammar.fillers:
            if filler[0] in steps:
                heapq.heappush(heap, (cost + 3, audit + "I", i, steps[filler[0]]))
        if i == len(turns):
            continue
        initial, gone, cut = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, s))
        if not gone:
            for filler in grammar.fillers:
                if filler[0] in steps:
                    heapq.heappush(heap, (cost + 3 + 3 * cut, audit + "R", i + 1, steps[filler[0]]))
            if initial in steps:
                heapq.heappush(heap, (cost + 3 * cut, audit + "K", i + 1, steps[initial]))


@pytest.mark.parametrize("grammar, letters", [(CHAT, ["s", "u", "a", "x", ""]), (WITH_TOOLS, ["s", "u", "a", "t", "x"])])
def test_audits_are_the_least_of_the_cheapest(grammar, letters):
    rng = random.Random(1)
    made = [[(rng.choice(letters), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 13, 40]))]
            for _ in range(800)]
    flat = [t for c in made for t in c]
    columns = [np.array([t[i] for t in flat], dtype=object if i == 0 else bool) for i in range(3)]
    found = cheapest_repairs(grammar, np.array([len(c) for c in made]), *columns)
    for turns, (cost, audit, roles) in zip(made, found):
        assert (cost, audit) == cheapest(grammar, turns)
        state, i, roles = 0, 0, iter(roles)
        for letter in audit.decode():
            if letter in "KRI":
                state = grammar.steps[state][turns[i][0] if letter == "K" else next(roles)[0]]
            i += letter != "I"
        assert i == len(turns) and state in grammar.final and next(roles, None) is None


def repair(spark, turns):
    rows = conversations.repair_conversations(spark.createDataFrame([(*t, "x", "y") for t in turns], TURNS).repartition(3)).collect()
    reports = {r.conv_id: tuple(r.report) for r in rows if r.place == 0}
    kept = {c: [] for c in reports}
    for r in sorted((r for r in rows if r.place), key=lambda r: r.place):
        kept[r.conv_id].append((r.edit, r.role, r.text))
        assert r.place == len(kept[r.conv_id])
    return reports, kept


def test_repairs_of_small_conversations(spark):
    # Made-up turns with deliberate faults.
    reports, kept = repair(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 4, "assistant", "Because it is"),
        (3, None, "user", None), (3, None, None, " \t\n"),
        (4, 5, "assistant", "So. \n"), (4, 7, "user", "Thanks!"), (4, 9, "assistant", "Bye."),
        (5, 1, "user", "And?")])
    assert reports == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (2, 0, 0, 0, 0, 3, "IKKK"), 5: (0, 0, 0, 0, 0, 3, "KI")}
    assert kept[2] == [("K", "user", "Why?"), ("K", "assistant", "Because it is")]
    assert kept[3] == []
    assert kept[4][0] == ("I", "user", "") and kept[5][1] == ("I", "assistant", "")


def test_results_dont_depend_on_how_turns_reach_a_task(spark, monkeypatch):
    # Made-up turns; one conversation holds a third of all rows.
    rng = random.Random(9)
    turns = [(0 if rng.random() < 0.3 else rng.randrange(1, 60), rng.randrange(30), rng.choice(["user", "assistant", "system", None]),
              rng.choice(["Yes.", "No", "", "Perhaps!", None])) for _ in range(900)]
    whole = repair(spark, turns)
    monkeypatch.setattr(conversations, "STEP_TURNS", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert repair(spark, turns) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_turns_give_no_reports(spark):
    assert repair(spark, []) == ({}, {})
