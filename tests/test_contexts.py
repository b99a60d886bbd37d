"""Contexts of several characters: counts against plain loops, and the law that
completions follow the texts."""

from __future__ import annotations

import itertools
import math
import pickle
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from charloom.operators import contexts
from charloom.operators.vocab import Vocabulary
from charloom.plans import prompts
from plain_corpus import current_docs, split_of

TEXTS = ["abcabcabd", "", "ab", "b", "aaaaaaa", None, "héé x" * 30, "\0a\0b"]


def plain_counts(texts, k, block=None):
    """{(split, context, next): [n, n_first]} of (split, text) rows."""
    out = defaultdict(lambda: [0, 0])
    for split, text in texts:
        text = text or ""
        pieces = [(text, 0)] if not block else [(text[a:a + block + 1], 1) for a in range(0, len(text) - block, block)]
        for piece, start in pieces:
            for p in range(start, len(piece)):
                for j in range(min(p, k) + 1):
                    count = out[split, piece[p - j:p], piece[p]]
                    count[0] += 1
                    count[1] += p == j or j == k
    return {key: tuple(n) for key, n in out.items()}


@pytest.mark.parametrize("k, block", [(5, None), (3, 4), (5, 8), (0, None)])
@pytest.mark.parametrize("alphabet", [0, 3000])
def test_counts_equal_plain_loops(spark, k, block, alphabet):
    # Made-up texts; a large alphabet doesn't fit in one number a row.
    many = "".join(chr(0x4E00 + i) for i in range(alphabet))
    rows = [("t" if i % 2 else "v", t) for i, t in enumerate([*TEXTS, many])]
    docs = spark.createDataFrame(rows, "split string, text string").repartition(3)
    vocab = Vocabulary.from_chars("".join(t or "" for _, t in rows))
    found = contexts.count_contexts(docs, vocab, k, block, ["split"]).collect()
    assert {(r.split, r.context, r.next_char): (r.n, r.n_first) for r in found} == plain_counts(rows, k, block)
    assert len(found) == len({(r.split, r.context, r.next_char) for r in found})


def follow(texts, k):
    """{context: Counter of next characters} over whole texts."""
    out = defaultdict(Counter)
    for (_, context, char), (n, _) in plain_counts([("", t) for t in texts], k).items():
        out[context][char] += n
    return out


def law(completions, prompt_of, table, k):
    """Mean cost of the drawn characters, and mean entropy of what they were drawn from."""
    cost = entropy = n = 0
    for request, text in completions.items():
        for p in range(len(prompt_of[request]), len(text)):
            context = next(text[p - j:p] for j in range(min(k, p), -1, -1) if text[p - j:p] in table)
            found = table[context]
            total = sum(found.values())
            assert found[text[p]] > 0
            cost -= math.log(found[text[p]] / total)
            entropy -= sum(c / total * math.log(c / total) for c in found.values())
            n += 1
    return cost / n, entropy / n


def test_completions_follow_the_longest_known_ending_both_ways(spark):
    rng = random.Random(3)
    words = ["tra", "la", "lu", "tri", "ö", " "]
    texts = ["".join(rng.choice(words) for _ in range(300)) for _ in range(20)]
    vocab = Vocabulary.from_chars("".join(texts) + "Z")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = contexts.count_contexts(docs, vocab, 3).persist()
    asked = [(i, rng.choice(["t", "Z", "la Z", "lu tr", "öö"]), rng.choice([0, 1, 12])) for i in range(400)]
    requests = spark.createDataFrame(asked, "request_id long, prompt string, n_new int")
    sent = contexts.complete_with_contexts(requests.repartition(1), counts, vocab, 3).collect()
    assert sorted(sent) == sorted(contexts.complete_with_contexts(requests.repartition(5), counts, vocab, 3).collect())
    assert sorted(sent) == sorted(contexts.complete_with_contexts(requests, counts, vocab, 3, sent_rows=0).collect())
    completions, prompt_of = {r.request_id: r.completion for r in sent}, {i: p for i, p, _ in asked}
    assert all(completions[i].startswith(p) and len(completions[i]) == len(p) + n for i, p, n in asked)
    cost, entropy = law(completions, prompt_of, follow(texts, 3), 3)
    assert abs(cost - entropy) < 0.05 * entropy


def test_registered_completions_follow_the_train_texts(spark, sf0001):
    found = {r.request_id: r for r in prompts.generate_completions_context(spark, sf0001).collect()}
    docs = current_docs(sf0001)
    split = split_of(docs)
    table = follow([t for d, t in docs if split[d] == "train"], 5)
    order1 = {r.request_id: r for r in prompts.generate_completions_counts(spark, sf0001).collect()}
    assert {i: r.n_new for i, r in found.items()} == {i: r.n_new for i, r in order1.items()}
    prompt_of = {i: r.completion[:len(r.completion) - r.n_new] for i, r in found.items()}
    cost, entropy = law({i: r.completion for i, r in found.items()}, prompt_of, table, 5)
    assert abs(cost - entropy) < 0.05 * entropy


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], "context string, next_char string, n long")
    requests = spark.createDataFrame([(1, "a", 0)], "request_id long, prompt string, n_new int")
    vocab = Vocabulary.from_chars("a")
    assert [tuple(r) for r in contexts.complete_with_contexts(requests, none, vocab).collect()] == [(1, "a", 0)]
    with pytest.raises(ValueError, match="no text"):
        contexts.complete_with_contexts(requests.selectExpr("request_id", "prompt", "3 n_new"), none, vocab)


def test_a_tree_is_small_enough_to_send():
    letters = [chr(0x61 + i) for i in range(20)]
    rows = [("".join(c), "x", 1) for j in range(5) for c in itertools.product(letters, repeat=j)]
    table = pa.table(dict(zip(("context", "next_char", "n"), map(list, zip(*rows)))))
    tree = contexts.EndingTree(table, Vocabulary.from_chars([*letters, "x"]))
    assert len(pickle.dumps(tree)) < 25 * len(rows)
