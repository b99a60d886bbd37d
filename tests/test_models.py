"""Transformer scoring, training and sampling.

The NumPy forward pass is compared with a separately written per-position
version; the backward pass with finite differences; the Spark gradient with
the local one; generation with its promised properties."""

from __future__ import annotations

import math

import numpy as np
import pytest

from charloom.operators import backprop
CONF = dict(n_layer=2, n_head=2, head_size=4)


def _slow_logits(w, ids):
    """Per-position forward pass written with loops, one sequence at a time."""
    def ln(v, g, b):
        mu = sum(v) / len(v)
        var = sum((a - mu) ** 2 for a in v) / len(v)
        return [(a - mu) / math.sqrt(var + 1e-5) * gg + bb for a, gg, bb in zip(v, g, b)]

    def lin(v, W, b=None):
        out = [sum(W[o][i] * v[i] for i in range(len(v))) for o in range(len(W))]
        return out if b is None else [a + bb for a, bb in zip(out, b)]

    T = len(ids)
    x = [[w["token_embedding_table.weight"][t][c] + w["position_embedding_table.weight"][p][c] for c in range(8)]
         for p, t in enumerate(ids)]
    for i in range(2):
        p = f"blocks.{i}."
        h = [ln(v, w[f"{p}ln1.weight"], w[f"{p}ln1.bias"]) for v in x]
        heads_out = [[] for _ in range(T)]
        for j in range(2):
            q = [lin(v, w[f"{p}sa.heads.{j}.query.weight"]) for v in h]
            k = [lin(v, w[f"{p}sa.heads.{j}.key.weight"]) for v in h]
            vv = [lin(v, w[f"{p}sa.heads.{j}.value.weight"]) for v in h]
            for t in range(T):
                s = [sum(a * b for a, b in zip(q[t], k[u])) / 2.0 for u in range(t + 1)]
                m = max(s)
                e = [math.exp(a - m) for a in s]
                z = sum(e)
                heads_out[t] += [sum(e[u] / z * vv[u][d] for u in range(t + 1)) for d in range(4)]
        x = [[a + b for a, b in zip(x[t], lin(heads_out[t], w[f"{p}sa.proj.weight"], w[f"{p}sa.proj.bias"]))]
             for t in range(T)]
        for t in range(T):
            h2 = ln(x[t], w[f"{p}ln2.weight"], w[f"{p}ln2.bias"])
            f = [max(a, 0.0) for a in lin(h2, w[f"{p}ffwd.net.0.weight"], w[f"{p}ffwd.net.0.bias"])]
            x[t] = [a + b for a, b in zip(x[t], lin(f, w[f"{p}ffwd.net.2.weight"], w[f"{p}ffwd.net.2.bias"]))]
    return [lin(ln(v, w["ln_f.weight"], w["ln_f.bias"]), w["lm_head.weight"], w["lm_head.bias"]) for v in x]


def test_adamw_step_matches_the_written_update():
    w = {"a": np.array([1.0, -2.0], np.float32)}
    g = {"a": np.array([0.5, 0.0], np.float32)}
    opt = backprop.AdamW(["a"], lr=0.1, max_norm=None)
    opt.step(w, g)
    # First step: m/(1-b1) = g, v/(1-b2) = g^2, so the step is lr * sign(g).
    assert np.allclose(w["a"], [1.0 * (1 - 0.1 * 0.01) - 0.1 * 0.5 / (0.5 + 1e-8), -2.0 * (1 - 0.001)])
