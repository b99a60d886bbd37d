"""Gradients of the character transformer's training loss, and its optimizer.

`loss_and_grads` runs the same pre-norm decoder forward pass as
`charloom.operators.transformer.forward`, with training dropout (on the
attention weights, after the attention projection and after the feed-forward
block), and returns the mean cross-entropy over all B*T positions together
with the gradient of every named weight. It is plain NumPy on one batch, so a
Spark task can run it on the windows it holds; the job sums the gradients of
all tasks.

`AdamW` keeps the moment estimates and applies one decoupled-weight-decay
Adam update, after clipping the global gradient norm.
"""

from __future__ import annotations

import numpy as np

EPS = 1e-5


def init_weights(spec: list[tuple[str, list[int]]], seed: int, std: float = 0.02) -> dict:
    """Fresh weights for the names and shapes of `spec`: linear and embedding
    weights normal(0, std), biases zero, layer-norm scales one."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in spec:
        if name.endswith(".bias"):
            out[name] = np.zeros(shape, np.float32)
        elif name.startswith("ln_f.") or ".ln1." in name or ".ln2." in name:
            out[name] = np.ones(shape, np.float32)
        else:
            out[name] = rng.normal(0.0, std, size=shape).astype(np.float32)
    return out


def _ln_forward(x, g, b):
    mu = x.mean(axis=-1, keepdims=True)
    var = ((x - mu) ** 2).mean(axis=-1, keepdims=True)
    rstd = 1.0 / np.sqrt(var + EPS)
    xhat = (x - mu) * rstd
    return xhat * g + b, (xhat, rstd, g)


def _ln_backward(dy, cache):
    xhat, rstd, g = cache
    dg = (dy * xhat).sum(axis=(0, 1))
    db = dy.sum(axis=(0, 1))
    dxhat = dy * g
    dx = rstd * (dxhat - dxhat.mean(axis=-1, keepdims=True)
                 - xhat * (dxhat * xhat).mean(axis=-1, keepdims=True))
    return dx, dg, db


def _dropout_mask(rng, shape, p, dtype):
    if p <= 0.0 or rng is None:
        return None
    return (rng.random(shape) >= p).astype(dtype) / (1.0 - p)


def loss_and_grads(w: dict, config: dict, x: np.ndarray, y: np.ndarray, dropout: float = 0.0,
                   rng: np.random.Generator | None = None) -> tuple[float, dict]:
    """Mean -ln softmax(logits)[y] over the (B, T) batch and d loss / d w.

    `w` maps checkpoint names to arrays; `config` holds n_layer, n_head and
    head_size. Dropout with rate `dropout` is drawn from `rng` (none when
    `rng` is None)."""
    n_layer, n_head, d = config["n_layer"], config["n_head"], config["head_size"]
    bsz, t = x.shape
    dt = w["token_embedding_table.weight"].dtype
    scale = d ** -0.5
    mask = np.triu(np.ones((t, t), dtype=bool), k=1)
    h = w["token_embedding_table.weight"][x] + w["position_embedding_table.weight"][:t][None]
    caches = []
    for i in range(n_layer):
        p = f"blocks.{i}."
        wq = np.stack([w[f"{p}sa.heads.{j}.query.weight"] for j in range(n_head)])
        wk = np.stack([w[f"{p}sa.heads.{j}.key.weight"] for j in range(n_head)])
        wv = np.stack([w[f"{p}sa.heads.{j}.value.weight"] for j in range(n_head)])
        a, c1 = _ln_forward(h, w[f"{p}ln1.weight"], w[f"{p}ln1.bias"])
        q = np.einsum("btc,hdc->bhtd", a, wq)
        k = np.einsum("btc,hdc->bhtd", a, wk)
        v = np.einsum("btc,hdc->bhtd", a, wv)
        s = np.matmul(q, k.transpose(0, 1, 3, 2)) * scale
        s = np.where(mask, -np.inf, s)
        s = s - s.max(axis=-1, keepdims=True)
        P = np.exp(s)
        P = P / P.sum(axis=-1, keepdims=True)
        m_att = _dropout_mask(rng, P.shape, dropout, dt)
        Pd = P * m_att if m_att is not None else P
        o = np.matmul(Pd, v)
        oc = o.transpose(0, 2, 1, 3).reshape(bsz, t, n_head * d)
        proj = oc @ w[f"{p}sa.proj.weight"].T + w[f"{p}sa.proj.bias"]
        m_proj = _dropout_mask(rng, proj.shape, dropout, dt)
        h1 = h + (proj * m_proj if m_proj is not None else proj)
        a2, c2 = _ln_forward(h1, w[f"{p}ln2.weight"], w[f"{p}ln2.bias"])
        z = a2 @ w[f"{p}ffwd.net.0.weight"].T + w[f"{p}ffwd.net.0.bias"]
        r = np.maximum(z, 0.0)
        f = r @ w[f"{p}ffwd.net.2.weight"].T + w[f"{p}ffwd.net.2.bias"]
        m_ff = _dropout_mask(rng, f.shape, dropout, dt)
        h = h1 + (f * m_ff if m_ff is not None else f)
        caches.append((a, c1, wq, wk, wv, q, k, v, P, m_att, Pd, oc, m_proj, c2, a2, z, r, m_ff))
    hf, cf = _ln_forward(h, w["ln_f.weight"], w["ln_f.bias"])
    logits = hf @ w["lm_head.weight"].T + w["lm_head.bias"]

    z64 = logits.astype(np.float64)
    z64 = z64 - z64.max(axis=-1, keepdims=True)
    ez = np.exp(z64)
    tot = ez.sum(axis=-1, keepdims=True)
    logp_y = np.take_along_axis(z64, y[:, :, None], axis=2)[:, :, 0] - np.log(tot[:, :, 0])
    n = bsz * t
    loss = float(-logp_y.mean())

    g = {}
    dlogits = ez / tot
    np.put_along_axis(dlogits, y[:, :, None], np.take_along_axis(dlogits, y[:, :, None], axis=2) - 1.0, axis=2)
    dlogits = (dlogits / n).astype(dt)
    g["lm_head.weight"] = np.einsum("btv,btc->vc", dlogits, hf)
    g["lm_head.bias"] = dlogits.sum(axis=(0, 1))
    dh, g["ln_f.weight"], g["ln_f.bias"] = _ln_backward(dlogits @ w["lm_head.weight"], cf)
    for i in reversed(range(n_layer)):
        p = f"blocks.{i}."
        a, c1, wq, wk, wv, q, k, v, P, m_att, Pd, oc, m_proj, c2, a2, z, r, m_ff = caches[i]
        df = dh * m_ff if m_ff is not None else dh
        g[f"{p}ffwd.net.2.weight"] = np.einsum("bto,bti->oi", df, r)
        g[f"{p}ffwd.net.2.bias"] = df.sum(axis=(0, 1))
        dz = (df @ w[f"{p}ffwd.net.2.weight"]) * (z > 0)
        g[f"{p}ffwd.net.0.weight"] = np.einsum("bto,bti->oi", dz, a2)
        g[f"{p}ffwd.net.0.bias"] = dz.sum(axis=(0, 1))
        dh1_ln, g[f"{p}ln2.weight"], g[f"{p}ln2.bias"] = _ln_backward(dz @ w[f"{p}ffwd.net.0.weight"], c2)
        dh1 = dh + dh1_ln
        dproj = dh1 * m_proj if m_proj is not None else dh1
        g[f"{p}sa.proj.weight"] = np.einsum("bto,bti->oi", dproj, oc)
        g[f"{p}sa.proj.bias"] = dproj.sum(axis=(0, 1))
        doc = dproj @ w[f"{p}sa.proj.weight"]
        do = doc.reshape(bsz, t, n_head, d).transpose(0, 2, 1, 3)
        dPd = np.matmul(do, v.transpose(0, 1, 3, 2))
        dv = np.matmul(Pd.transpose(0, 1, 3, 2), do)
        dP = dPd * m_att if m_att is not None else dPd
        ds = P * (dP - (dP * P).sum(axis=-1, keepdims=True)) * scale
        dq = np.matmul(ds, k)
        dk = np.matmul(ds.transpose(0, 1, 3, 2), q)
        gq = np.einsum("bhtd,btc->hdc", dq, a)
        gk = np.einsum("bhtd,btc->hdc", dk, a)
        gv = np.einsum("bhtd,btc->hdc", dv, a)
        for j in range(n_head):
            g[f"{p}sa.heads.{j}.query.weight"] = gq[j]
            g[f"{p}sa.heads.{j}.key.weight"] = gk[j]
            g[f"{p}sa.heads.{j}.value.weight"] = gv[j]
        da = (np.einsum("bhtd,hdc->btc", dq, wq) + np.einsum("bhtd,hdc->btc", dk, wk)
              + np.einsum("bhtd,hdc->btc", dv, wv))
        dx_ln, g[f"{p}ln1.weight"], g[f"{p}ln1.bias"] = _ln_backward(da, c1)
        dh = dh1 + dx_ln
    dtok = np.zeros_like(w["token_embedding_table.weight"])
    np.add.at(dtok, x, dh)
    g["token_embedding_table.weight"] = dtok
    dpos = np.zeros_like(w["position_embedding_table.weight"])
    dpos[:t] = dh.sum(axis=0)
    g["position_embedding_table.weight"] = dpos
    return loss, g


class AdamW:
    """Adam with decoupled weight decay, applied to every weight, after
    clipping the global gradient norm to `max_norm`. Defaults are the common
    ones: betas (0.9, 0.999), eps 1e-8, weight decay 0.01."""

    def __init__(self, names, lr: float = 3e-4, betas=(0.9, 0.999), eps: float = 1e-8,
                 weight_decay: float = 0.01, max_norm: float | None = 1.0):
        self.lr, self.b1, self.b2 = lr, betas[0], betas[1]
        self.eps, self.wd, self.max_norm = eps, weight_decay, max_norm
        self.t = 0
        self.m: dict = {}
        self.v: dict = {}
        self.names = list(names)

    def step(self, w: dict, g: dict) -> float:
        """Update `w` in place from gradients `g`; returns the gradient norm
        before clipping."""
        norm = float(np.sqrt(sum(float((g[n].astype(np.float64) ** 2).sum()) for n in self.names)))
        clip = 1.0
        if self.max_norm is not None:
            clip = min(1.0, self.max_norm / (norm + 1e-6))
        self.t += 1
        c1 = 1.0 - self.b1 ** self.t
        c2 = 1.0 - self.b2 ** self.t
        for n in self.names:
            gn = g[n] * clip
            if n not in self.m:
                self.m[n] = np.zeros_like(w[n])
                self.v[n] = np.zeros_like(w[n])
            w[n] *= (1.0 - self.lr * self.wd)
            self.m[n] = self.b1 * self.m[n] + (1.0 - self.b1) * gn
            self.v[n] = self.b2 * self.v[n] + (1.0 - self.b2) * gn * gn
            w[n] -= (self.lr * (self.m[n] / c1) / (np.sqrt(self.v[n] / c2) + self.eps)).astype(w[n].dtype)
        return norm
