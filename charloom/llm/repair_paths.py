"""The cheapest edits that bring sequences of turns into a given order of roles.

A node is a place in a conversation and a state of the grammar; an arc is an edit.
Costs are found backwards from the end. Of the arcs that lie on a cheapest path, the
least sequence of edit letters (the audit) is chosen by prefix doubling: nodes are
ranked by their least next 1, 2, 4, ... letters, each rank from two of half the length,
joined by a pointer to where the first half ends. Read backwards, the pointers give
the path.

A grammar may reach several states by the same letters (a new role that can be one of
two, say). A pointer therefore is a place and a set of states, of which the ranks
choose.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Letters by the number they have in ranks: in ASCII order, after the end of an audit.
LETTERS = np.array([ord(c) for c in "\0" + DELETE + INSERT + KEEP + REROLE], np.uint8)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
NEVER = 1 << 40


@dataclass(frozen=True)
class Grammar:
    """Allowed orders of roles: for each state the next state by the role's first letter.

    Reading starts in state 0 and may end in `final` states. `fillers` are the roles
    that an edit can give. At most 8 states; state 0 or fillers must lead to an end."""

    steps: tuple[dict[str, int], ...]
    final: tuple[int, ...]
    fillers: tuple[str, ...]

    def filled(self, state: int) -> dict[int, str]:
        """States that a filler leads to, and the least such filler."""
        return {self.steps[state][r[0]]: r for r in sorted(self.fillers, reverse=True) if r[0] in self.steps[state]}


#: An optional system turn, then user and assistant in turn, or nothing at all.
CHAT = Grammar(({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), (0, 3), ("user", "assistant"))


def cheapest_repairs(grammar: Grammar, lengths: np.ndarray, initial: np.ndarray, droppable: np.ndarray,
                     truncated: np.ndarray) -> list[tuple[int, bytes, list[str]]]:
    """Cost, audit and new roles (one for each inserted or renamed turn) of each conversation.

    The conversations' turns follow one another: `initial` is the first letter of each
    role, `droppable` marks turns that have to go, `truncated` those that cost more to keep."""
    out: list = [None] * len(lengths)
    first = np.cumsum(lengths) - lengths
    # Conversations of similar length together, so that a long one doesn't stretch the others' audits.
    size = np.ceil(np.log2(lengths + 1)).astype(int)
    for s in np.unique(size):
        which = np.flatnonzero(size == s)
        which = which[np.argsort(-lengths[which], kind="stable")]
        turns = np.concatenate([np.arange(first[c], first[c] + lengths[c]) for c in which]).astype(np.int64)
        paths = _Paths(grammar, lengths[which], initial[turns], droppable[turns], truncated[turns])
        for c, found in zip(which, paths.read()):
            out[c] = found
    return out


class _Paths:
    """Conversations, longest first, each with one place more than it has turns."""

    def __init__(self, grammar: Grammar, lengths, initial, droppable, truncated):
        self.grammar, self.n_states = grammar, len(grammar.steps)
        self.begin = np.cumsum(lengths + 1) - lengths - 1
        self.end = self.begin + lengths
        places = int(self.end[-1]) + 1
        turn = np.ones(places, bool)
        turn[self.end] = False
        # What it costs to keep or rename the turn at each place, and where keeping leads.
        self.kept = np.full(places, NEVER)
        self.kept[turn] = np.where(droppable, NEVER, np.where(truncated, TRUNCATED_COST, 0))
        self.removed = np.where(turn, DELETE_COST, NEVER)
        self.after = np.full((places, self.n_states), -1)
        for s, steps in enumerate(grammar.steps):
            for letter, t in steps.items():
                self.after[np.flatnonzero(turn)[initial == letter], s] = t
        self.filled = [list(grammar.filled(s)) for s in range(self.n_states)]
        self.cost = np.full((places + 1, self.n_states), NEVER)
        self._find_costs(lengths)

    def _arcs(self, at: np.ndarray, s: int):
        """Letter, target state, cost, and whether a turn is used up, of the edits from state s at some places."""
        yield DELETE, s, self.removed[at], 1
        for t in self.filled[s]:
            yield INSERT, t, INSERT_COST, 0
            yield REROLE, t, self.kept[at] + REROLE_COST, 1
        for t in set(self.grammar.steps[s].values()):
            yield KEEP, t, np.where(self.after[at, s] == t, self.kept[at], NEVER), 1

    def _find_costs(self, lengths: np.ndarray) -> None:
        self.cost[np.ix_(self.end, self.grammar.final)] = 0
        for back in range(int(lengths[0]) + 1):
            at = self.end[:np.searchsorted(-lengths, -back, side="right")] - back
            for uses in (1, 0):
                # Insertions stay at their place: repeated, they reach every state.
                for _ in range(1 if uses else self.n_states - 1):
                    for s in range(self.n_states):
                        for _, t, cost, used in self._arcs(at, s):
                            if used == uses and (used == 0 or back):
                                self.cost[at, s] = np.minimum(self.cost[at, s], cost + self.cost[at + used, t])

    def _least_letters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's least letter on a cheapest path, its next place, and its next states as bits."""
        places = np.arange(len(self.cost) - 1)
        shape = len(places), self.n_states
        letter, states = np.full(shape, len(LETTERS)), np.zeros(shape, np.uint8)
        place = np.repeat(places[:, None], self.n_states, axis=1)
        for s in range(self.n_states):
            for name, t, cost, used in self._arcs(places, s):
                code = int(np.flatnonzero(LETTERS == ord(name))[0])
                cheapest = (self.cost[:-1, s] < NEVER) & (self.cost[:-1, s] == cost + self.cost[places + used, t])
                better = cheapest & (code < letter[:, s])
                letter[better, s], states[better, s], place[better, s] = code, 0, places[better] + used
                states[cheapest & (code == letter[:, s]), s] |= 1 << t
        for s in self.grammar.final:
            letter[self.end, s], states[self.end, s], place[self.end, s] = 0, 1 << s, self.end
        return letter.ravel().astype(np.int32), place.ravel().astype(np.int32), states.ravel()

    def _halves(self, level, nodes):
        """For each node and state: the node where its first half ends (in that state), and whether it is one of the least."""
        rank, place, states = level
        ends = place[nodes].astype(np.int64)[:, None] * self.n_states + np.arange(self.n_states)
        there = (states[nodes][:, None] >> np.arange(self.n_states)) & 1 == 1
        ahead = np.where(there, rank[ends], np.iinfo(np.int32).max)
        return ends, there & (ahead == ahead.min(axis=1)[:, None]), ahead.min(axis=1)

    def read(self) -> list[tuple[int, bytes, list[str]]]:
        levels = [self._least_letters()]
        letters = levels[0][0]
        start = self.begin * self.n_states
        everyone = np.arange(len(letters))
        while True:
            rank, place, states = levels[-1]
            ends, least, ahead = self._halves((letters, place, states), start)
            if (ahead == 0).all():
                break
            ends, least, ahead = self._halves(levels[-1], everyone)
            joined = np.bitwise_or.reduce(np.where(least, states[ends], 0), axis=1).astype(np.uint8)
            further = place[ends[everyone, least.argmax(axis=1)]]
            ranks = np.unique(rank.astype(np.int64) << 32 | ahead, return_inverse=True)[1]
            levels.append((ranks.astype(np.int32), further, joined))
        nodes, goal = start[:, None], ends[np.arange(len(start)), least.argmax(axis=1)][:, None]
        for level in levels[-2::-1]:
            flat, target = nodes.ravel(), goal.ravel()
            ends, least, _ = self._halves(level, flat)
            # Of equally good middles, one from which the second half can end where it has to.
            reaches = (level[2][ends] >> (target % self.n_states)[:, None]) & 1 == 1
            middle = ends[np.arange(len(flat)), (least & reaches).argmax(axis=1)]
            nodes = np.stack([flat, middle], axis=1).reshape(len(start), -1)
            goal = np.stack([middle, target], axis=1).reshape(len(start), -1)
        return [self._path(s, n, g, letters[n]) for s, n, g in zip(start, nodes, goal)]

    def _path(self, start, nodes, goals, codes) -> tuple[int, bytes, list[str]]:
        roles = [self.grammar.filled(n % self.n_states)[g % self.n_states]
                 for n, g, c in zip(nodes, goals, LETTERS[codes]) if c in (ord(INSERT), ord(REROLE))]
        return int(self.cost.ravel()[start]), LETTERS[codes[codes > 0]].tobytes(), roles
