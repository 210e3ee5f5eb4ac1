"""The NumPy LSTM kernel: fixed-weight outputs, gradients, and learning a sine wave."""

from __future__ import annotations

import numpy as np
import pytest

from isotherm.functions import lstm


def fixture_params(hidden: int, layers: int) -> dict[str, np.ndarray]:
    """Element j of tensor k is (((7j + 3k) mod 11) - 5) / 10, tensors in their usual order."""
    out = {}
    for k, (name, shape) in enumerate(lstm.tensor_shapes(hidden, layers)):
        size = int(np.prod(shape))
        out[name] = np.array([(((7 * j + 3 * k) % 11) - 5) / 10 for j in range(size)], dtype=np.float64).reshape(shape)
    return out


WINDOW = np.array([24, 26, 25, 23, 27, 30, 28], dtype=np.float64)


@pytest.mark.parametrize(
    "hidden,layers,expected,reversed_expected",
    [(1, 1, -0.057036362439, -0.074629504199), (2, 2, 0.069495444733, 0.065931256422)],
)
def test_fixed_weight_outputs(hidden, layers, expected, reversed_expected):
    params = fixture_params(hidden, layers)
    scaled = (WINDOW - 20.0) / (30.0 - 20.0)
    y = lstm.forward(params, scaled[None, :], layers)[0]
    assert y == pytest.approx(expected, abs=1e-11)
    assert lstm.forward(params, scaled[::-1][None, :].copy(), layers)[0] == pytest.approx(reversed_expected, abs=1e-11)
    assert 20.0 + y * 10.0 == pytest.approx({1: 19.429636375613, 2: 20.694954447331}[hidden], abs=1e-9)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    params = lstm.init_params(rng, 4, 2)
    x = rng.normal(size=(5, 6))
    target = rng.normal(size=5)
    y, caches = lstm.forward(params, x, 2, keep=True)
    _, dy = lstm.mse_grad(y, target)
    grads = lstm.backward(params, caches, dy, 2)
    eps = 1e-6
    for name, p in params.items():
        flat = p.ravel()
        for j in range(0, flat.size, max(1, flat.size // 7)):
            old = flat[j]
            flat[j] = old + eps
            up, _ = lstm.mse_grad(lstm.forward(params, x, 2), target)
            flat[j] = old - eps
            down, _ = lstm.mse_grad(lstm.forward(params, x, 2), target)
            flat[j] = old
            assert grads[name].ravel()[j] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-8), name


def test_learns_sine_wave_better_than_last_value():
    t = np.arange(400)
    series = 25 + 5 * np.sin(2 * np.pi * t / 30)
    scaled = (series - series.min()) / (series.max() - series.min())
    x = np.stack([scaled[i : i + 7] for i in range(len(scaled) - 7)])
    y = scaled[7:]
    rng = np.random.default_rng(np.random.SeedSequence([1, 2]))
    params, hist = lstm.fit(x[:300], y[:300], x[300:], y[300:], 16, 1, 0.01, 40, 100, 0.1, 32, rng)
    pred = lstm.predict_batched(params, x[300:], 1)
    mse = float(np.mean((pred - y[300:]) ** 2))
    naive = float(np.mean((x[300:, -1] - y[300:]) ** 2))
    assert mse < naive
    assert hist["val_loss"][-1] < hist["val_loss"][0]


def test_same_seed_same_weights():
    x = np.random.default_rng(0).normal(size=(50, 7))
    y = x.mean(axis=1)
    a, _ = lstm.fit(x, y, x, y, 4, 2, 0.01, 3, 2, 0.5, 8, np.random.default_rng(lstm.series_seed(5, "S1")))
    b, _ = lstm.fit(x, y, x, y, 4, 2, 0.01, 3, 2, 0.5, 8, np.random.default_rng(lstm.series_seed(5, "S1")))
    assert all(np.array_equal(a[k], b[k]) for k in a)


@pytest.mark.parametrize("hidden,layers", [(4, 2), (16, 1), (64, 1)])
def test_series_side_by_side_train_as_alone(hidden, layers):
    x = np.random.default_rng(0).normal(size=(90, 7))
    y = x.mean(axis=1)

    def series(n):
        return x[:n], y[:n], x[n:], y[n:], np.random.default_rng(lstm.series_seed(5, str(n)))

    sizes, settings = (20, 70, 33, 64), (hidden, layers, 0.01, 3, 2, 0.5, 32)
    for n, (params, history) in zip(sizes, lstm.fit_together([series(n) for n in sizes], *settings), strict=True):
        *own, rng = series(n)
        alone, alone_history = lstm.fit(*own, *settings, rng)
        assert all(np.array_equal(params[name], alone[name]) for name in alone) and history == alone_history
        assert [len(losses) for losses in history["train_batch_loss"]] == [-(-n // 32)] * 3
