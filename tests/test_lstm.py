"""The NumPy network: gradients against finite differences, and the forward pass against a plain loop."""

import numpy as np

from roadgauge.operators import lstm


def _small_params(rng, n_features=3, k=3):
    shapes = {
        "lstm/kernel": (n_features, 8), "lstm/recurrent_kernel": (2, 8), "lstm/bias": (8,),
        "lstm_1/kernel": (2, 4), "lstm_1/recurrent_kernel": (1, 4), "lstm_1/bias": (4,),
        "dense/kernel": (1, 2), "dense/bias": (2,), "dense_1/kernel": (2, k), "dense_1/bias": (k,),
    }
    return {n: rng.normal(scale=0.8, size=s) for n, s in shapes.items()}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    params = _small_params(rng)
    x = rng.normal(size=(5, 4, 3))
    y = np.array([0, 2, 1, 1, 0])
    _, grads = lstm.loss_and_grads(params, x, y)
    eps = 1e-6
    for name, p in params.items():
        for idx in np.ndindex(p.shape):
            old = p[idx]
            p[idx] = old + eps
            up, _ = lstm.loss_and_grads(params, x, y)
            p[idx] = old - eps
            down, _ = lstm.loss_and_grads(params, x, y)
            p[idx] = old
            numeric = (up - down) / (2 * eps)
            assert abs(numeric - grads[name][idx]) < 1e-5 * max(1.0, abs(numeric)), (name, idx)


def test_forward_matches_step_by_step_loop():
    rng = np.random.default_rng(5)
    params = _small_params(rng)
    x = rng.normal(size=(2, 4, 3))

    def sig(z):
        return 1 / (1 + np.exp(-z))

    def cell(seq, W, U, b):
        h = np.zeros(U.shape[0])
        c = np.zeros(U.shape[0])
        out = []
        for xt in seq:
            z = xt @ W + h @ U + b
            i, f, g, o = np.split(z, 4)
            c = sig(f) * c + sig(i) * max_(g)
            h = sig(o) * max_(c)
            out.append(h)
        return np.array(out)

    def max_(a):
        return np.maximum(a, 0)

    for r in range(2):
        h1 = cell(x[r], params["lstm/kernel"], params["lstm/recurrent_kernel"], params["lstm/bias"])
        h2 = cell(h1, params["lstm_1/kernel"], params["lstm_1/recurrent_kernel"], params["lstm_1/bias"])[-1]
        d = max_(h2 @ params["dense/kernel"] + params["dense/bias"])
        logits = d @ params["dense_1/kernel"] + params["dense_1/bias"]
        p = np.exp(logits - logits.max())
        p = p / p.sum()
        assert np.allclose(lstm.forward(params, x)[r], p)


def test_single_precision_is_kept():
    rng = np.random.default_rng(7)
    params = {n: p.astype(np.float32) for n, p in _small_params(rng).items()}
    x = rng.normal(size=(600, 4, 3)).astype(np.float32)
    loss, grads = lstm.loss_and_grads(params, x, np.zeros(600, int), 0.2, rng)
    assert np.isfinite(loss) and {g.dtype for g in grads.values()} == {np.dtype(np.float32)}
    told = lstm.probabilities(params, x)
    assert told.dtype == np.float32 and np.allclose(told, lstm.forward(params, x), atol=1e-6)
