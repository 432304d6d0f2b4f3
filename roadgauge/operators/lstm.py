"""The forecasting network as NumPy code that runs inside Spark tasks.

Network: LSTM 64 (every step) → LSTM 32 (last step) → dense 16 ReLU →
dense K softmax, with ReLU in place of tanh inside both LSTM cells. Gate
order is i, f, g, o:

    z = x W + h U + b;   c = s(f) c + s(i) relu(g);   h = s(o) relu(c)

Everything is vectorized over a batch of sequences, so one call scores a
whole Arrow batch. ``backward`` gives the gradients of the mean
cross-entropy for data-parallel training.
"""

from __future__ import annotations

import numpy as np

LAYER_NAMES = (
    "lstm/kernel", "lstm/recurrent_kernel", "lstm/bias",
    "lstm_1/kernel", "lstm_1/recurrent_kernel", "lstm_1/bias",
    "dense/kernel", "dense/bias",
    "dense_1/kernel", "dense_1/bias",
)


def expected_shapes(n_features: int = 6, k: int = 5, units1: int = 64, units2: int = 32, dense: int = 16):
    return {
        "lstm/kernel": [n_features, 4 * units1],
        "lstm/recurrent_kernel": [units1, 4 * units1],
        "lstm/bias": [4 * units1],
        "lstm_1/kernel": [units1, 4 * units2],
        "lstm_1/recurrent_kernel": [units2, 4 * units2],
        "lstm_1/bias": [4 * units2],
        "dense/kernel": [units2, dense],
        "dense/bias": [dense],
        "dense_1/kernel": [dense, k],
        "dense_1/bias": [k],
    }


def _lstm(x, W, U, b, keep_cache=False):
    """x: (T, D, B) → all h (T, H, B); optional cache for the backward pass. The type of x is kept.

    With the batch as last axis, each gate is one block of memory.
    """
    T, _, B = x.shape
    H = U.shape[0]
    gates = np.matmul(W.T, x)
    gates += b[:, None]
    cs, hs = np.empty((T, H, B), x.dtype), np.empty((T, H, B), x.dtype)
    for t, z in enumerate(gates):
        if t:
            z += U.T @ hs[t - 1]
        g = np.maximum(z[2 * H:3 * H], 0)
        # All four gates go through the sigmoid at once, as they lie side by side; g is put back after it.
        np.negative(z, out=z)
        np.exp(z, out=z)
        z += 1
        np.reciprocal(z, out=z)
        z[2 * H:3 * H] = g
        c = np.multiply(z[:H], g, out=cs[t])
        if t:
            c += z[H:2 * H] * cs[t - 1]
        h = np.maximum(c, 0, out=hs[t])
        h *= z[3 * H:]
    return hs, (gates, cs) if keep_cache else None


def forward(params: dict, x: np.ndarray, keep_cache: bool = False, dropout: float = 0.0, rng=None):
    """Class probabilities (B, K) for sequences x (B, T, D)."""
    x = np.ascontiguousarray(x.transpose(1, 2, 0))
    with np.errstate(over="ignore"):  # exp of a closed gate
        h1, c1 = _lstm(x, params["lstm/kernel"], params["lstm/recurrent_kernel"], params["lstm/bias"], keep_cache)
        m1 = _mask(h1, dropout, rng)
        h1d = h1 if m1 is None else h1 * m1
        h2, c2 = _lstm(h1d, params["lstm_1/kernel"], params["lstm_1/recurrent_kernel"], params["lstm_1/bias"], keep_cache)
    last = h2[-1].T
    m2 = _mask(last, dropout, rng)
    last_d = last if m2 is None else last * m2
    zd = last_d @ params["dense/kernel"] + params["dense/bias"]
    d = np.maximum(zd, 0)
    logits = d @ params["dense_1/kernel"] + params["dense_1/bias"]
    logits = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(logits)
    p = e / e.sum(axis=1, keepdims=True)
    if not keep_cache:
        return p
    return p, (x, h1, c1, m1, h1d, h2, c2, m2, last_d, zd, d)


def _mask(h, dropout, rng):
    """What dropout multiplies h by; None without dropout."""
    if dropout <= 0.0:
        return None
    return (rng.random(h.shape, np.float32) >= dropout) * h.dtype.type(1 / (1 - dropout))


def probabilities(params: dict, x: np.ndarray, rows: int = 256) -> np.ndarray:
    """``forward`` for any number of sequences, a few at a time, so that what it works on stays in the processor's cache."""
    return np.concatenate([forward(params, x[at:at + rows]) for at in range(0, max(1, len(x)), rows)])


def _lstm_backward(dh_all, x, hs, cache, W, U, inputs=True):
    """Back-propagate through one LSTM layer; dh_all: (T, H, B) gradient on every h. ``inputs``: give x's gradient too."""
    gates, cs = cache
    T, H, B = hs.shape
    i, f, g, o = gates.reshape(T, 4, H, B).transpose(1, 0, 2, 3)
    # What c's gradient is multiplied by for the gates i, f and g, and h's for o and c, for all steps at once.
    dz = np.subtract(1, gates).reshape(T, 4, H, B)
    dz[:, 0] *= i
    dz[:, 0] *= g
    dz[:, 1] *= f
    dz[1:, 1] *= cs[:-1]
    dz[0, 1] = 0
    np.multiply(i, g > 0, out=dz[:, 2])
    dz[:, 3] *= hs
    to_c = o * (cs > 0)
    dh, dc = dh_all[-1], 0
    for t in reversed(range(T)):
        dc = dh * to_c[t] + dc
        dz[t, :3] *= dc
        dz[t, 3] *= dh
        if t:
            dh = U @ dz[t].reshape(4 * H, B)
            dh += dh_all[t - 1]
            dc *= f[t]
    dz = dz.reshape(T, 4 * H, B)
    dW = np.matmul(x, dz.transpose(0, 2, 1)).sum(axis=0)
    dU = np.matmul(hs[:-1], dz[1:].transpose(0, 2, 1)).sum(axis=0)
    return np.matmul(W, dz) if inputs else None, dW, dU, dz.sum(axis=(0, 2))


def loss_and_grads(params: dict, x: np.ndarray, y: np.ndarray, dropout: float = 0.0, rng=None):
    """Mean cross-entropy over the batch and its gradient for every tensor."""
    p, (x_, h1, c1, m1, h1d, h2, c2, m2, last_d, zd, d) = forward(params, x, True, dropout, rng)
    B = x.shape[0]
    loss = float(-np.log(np.maximum(p[np.arange(B), y], 1e-7)).mean())
    dlogits = p.copy()
    dlogits[np.arange(B), y] -= 1
    dlogits /= B
    g = {}
    g["dense_1/kernel"] = d.T @ dlogits
    g["dense_1/bias"] = dlogits.sum(axis=0)
    dd = dlogits @ params["dense_1/kernel"].T * (zd > 0)
    g["dense/kernel"] = last_d.T @ dd
    g["dense/bias"] = dd.sum(axis=0)
    dlast = dd @ params["dense/kernel"].T
    if m2 is not None:
        dlast = dlast * m2
    dh2 = np.zeros_like(h2)
    dh2[-1] = dlast.T
    dh1, g["lstm_1/kernel"], g["lstm_1/recurrent_kernel"], g["lstm_1/bias"] = _lstm_backward(
        dh2, h1d, h2, c2, params["lstm_1/kernel"], params["lstm_1/recurrent_kernel"]
    )
    if m1 is not None:
        dh1 *= m1
    _, g["lstm/kernel"], g["lstm/recurrent_kernel"], g["lstm/bias"] = _lstm_backward(
        dh1, x_, h1, c1, params["lstm/kernel"], params["lstm/recurrent_kernel"], inputs=False
    )
    return loss, g


def init_params(n_features: int, k: int, seed: int = 0) -> dict:
    """Glorot-uniform kernels, orthogonal recurrent kernels, forget-gate bias 1."""
    rng = np.random.default_rng(seed)
    shapes = expected_shapes(n_features, k)
    params = {}
    for name, shape in shapes.items():
        if name.endswith("/bias"):
            b = np.zeros(shape)
            if name.startswith("lstm"):
                units = shape[0] // 4
                b[units:2 * units] = 1.0
            params[name] = b
        elif name.endswith("recurrent_kernel"):
            a = rng.normal(size=(shape[1], shape[0]))
            q, r = np.linalg.qr(a)
            q = q * np.sign(np.diag(r))
            params[name] = q.T[: shape[0], : shape[1]]
        else:
            limit = np.sqrt(6.0 / (shape[0] + shape[1]))
            params[name] = rng.uniform(-limit, limit, size=shape)
    return params
