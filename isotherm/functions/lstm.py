"""A stacked LSTM regressor in NumPy: forward pass, backpropagation through time, Adam.

This is the per-task kernel behind training and scoring; Spark decides which rows a task
sees. Parameters use the usual tensor names and shapes, stored flat in row-major order:
for each layer k ``lstm.weight_ih_l{k}`` (4H x inputs), ``lstm.weight_hh_l{k}`` (4H x H),
``lstm.bias_ih_l{k}`` and ``lstm.bias_hh_l{k}`` (4H), then ``fc.weight`` (1 x H) and
``fc.bias`` (1). Gates are ordered i, f, g, o. Every sample starts from a zero state and
only the last step of the top layer feeds the linear output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8


def tensor_shapes(hidden: int, num_layers: int, input_size: int = 1) -> list[tuple[str, tuple[int, ...]]]:
    """Required tensors, in order, with their shapes."""
    shapes: list[tuple[str, tuple[int, ...]]] = []
    for k in range(num_layers):
        inputs = input_size if k == 0 else hidden
        shapes += [
            (f"lstm.weight_ih_l{k}", (4 * hidden, inputs)),
            (f"lstm.weight_hh_l{k}", (4 * hidden, hidden)),
            (f"lstm.bias_ih_l{k}", (4 * hidden,)),
            (f"lstm.bias_hh_l{k}", (4 * hidden,)),
        ]
    shapes += [("fc.weight", (1, hidden)), ("fc.bias", (1,))]
    return shapes


def series_seed(seed: int, key: str | None) -> np.random.SeedSequence:
    """A seed from (seed, series key) that does not depend on where the series is processed."""
    tag = zlib.crc32(("" if key is None else str(key)).encode("utf-8"))
    return np.random.SeedSequence([int(seed) & 0xFFFFFFFF, tag])


def init_params(rng: np.random.Generator, hidden: int, num_layers: int, input_size: int = 1, dtype=np.float64) -> dict[str, np.ndarray]:
    """Uniform in +-1/sqrt(H) for every tensor."""
    bound = 1.0 / np.sqrt(hidden)
    return {name: rng.uniform(-bound, bound, size=shape).astype(dtype) for name, shape in tensor_shapes(hidden, num_layers, input_size)}


def params_from_flat(flat: Mapping[str, Iterable[float]], hidden: int, num_layers: int, input_size: int = 1) -> dict[str, np.ndarray]:
    """Reshape stored flat tensors into arrays (float64)."""
    out = {}
    for name, shape in tensor_shapes(hidden, num_layers, input_size):
        out[name] = np.asarray(flat[name], dtype=np.float64).reshape(shape)
    return out


def params_to_flat(params: Mapping[str, np.ndarray]) -> dict[str, list[float]]:
    return {name: np.asarray(p, dtype=np.float32).ravel().tolist() for name, p in params.items()}


def forward(params: Mapping[str, np.ndarray], x: np.ndarray, num_layers: int, keep: bool = False):
    """Predict for ``x`` of shape (batch, steps); returns (batch,) outputs, computed in the dtype of the parameters.

    With ``keep`` also returns what :func:`backward` needs.
    """
    if keep:
        network = Networks([params], num_layers, x.shape[1], len(x))
        return network.forward(x.T[:, None])[0], network
    dtype = params["fc.weight"].dtype
    seq = np.ascontiguousarray(x.T[:, :, None], dtype=dtype)
    steps, batch, _ = seq.shape
    for k in range(num_layers):
        w_hh = params[f"lstm.weight_hh_l{k}"]
        hidden = w_hh.shape[1]
        # One tanh gives every gate: sigmoid(z) = tanh(z / 2) / 2 + 1 / 2.
        factor = np.repeat(np.array([0.5, 0.5, 1.0, 0.5], dtype=dtype), hidden)
        offset = np.repeat(np.array([0.5, 0.5, 0.0, 0.5], dtype=dtype), hidden)
        w_in = (params[f"lstm.weight_ih_l{k}"] * factor[:, None]).T
        w_back = np.ascontiguousarray((w_hh * factor[:, None]).T)
        rows = seq.reshape(steps * batch, -1)
        gates = (rows * w_in if rows.shape[1] == 1 else rows @ w_in).reshape(steps, batch, 4 * hidden)
        gates += (params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"]) * factor
        hs = np.empty((steps, batch, hidden), dtype=dtype)
        cell = None
        for t in range(steps):
            gate = gates[t]
            if t > 0:
                gate += hs[t - 1] @ w_back
            np.tanh(gate, out=gate)
            gate *= factor
            gate += offset
            c = gate[:, :hidden] * gate[:, 2 * hidden : 3 * hidden]
            if t > 0:
                c += gate[:, hidden : 2 * hidden] * cell
            cell = c
            np.multiply(gate[:, 3 * hidden :], np.tanh(c), out=hs[t])
        seq = hs
    return (seq[-1] @ params["fc.weight"].T + params["fc.bias"])[:, 0]


def backward(params: Mapping[str, np.ndarray], network: Networks, dy: np.ndarray, num_layers: int) -> dict[str, np.ndarray]:
    """Gradients of a loss with d(loss)/d(output) = ``dy`` (shape (batch,))."""
    network.backward(dy[None])
    return network.unpacked(network.grads[0])


class Networks:
    """Networks of one shape that train side by side, each on batches of its own.

    A row of ``values`` holds all weights of a network, and per layer these are one matrix with the columns
    input, both biases and recurrent. Samples come last in every array, so each gate is one contiguous block;
    the gates are ordered i, f, o, g, with the three sigmoids together. Every product is
    taken per network and in the same shape, so a network does not depend on those beside it.
    Arrays are kept from batch to batch. Only the first networks, as many as a batch has, take part in it.
    """

    def __init__(self, models: Sequence[Mapping[str, np.ndarray]], num_layers: int, steps: int, batch: int):
        first = models[0]["lstm.weight_ih_l0"]
        self.hidden, self.layers, self.steps, dtype = len(first) // 4, num_layers, steps, first.dtype
        n, h = len(models), self.hidden
        self.widths = [first.shape[1] if k == 0 else h for k in range(num_layers)]
        total = sum(4 * h * (width + 2 + h) for width in self.widths) + h + 1
        self.values, self.grads = np.empty((n, total), dtype), np.empty((n, total), dtype)
        for row, model in zip(self.values, models, strict=True):
            self.pack(model, row)
        self.weights, self.slopes = self._matrices(self.values), self._matrices(self.grads)
        self.half = np.repeat(np.array([0.5, 1.0], dtype), [3 * h, h])[:, None]
        self.inputs = [np.zeros((n, width + 2 + h, steps, batch), dtype) for width in self.widths]
        for width, inputs in zip(self.widths, self.inputs, strict=True):
            inputs[:, width : width + 2] = 1.0
        self.top = np.ones((n, h + 1, batch), dtype)
        self.gates, self.cells, self.cells_tanh = (np.empty((num_layers, steps, n, rows * h, batch), dtype) for rows in (4, 1, 1))
        self.d_gates = np.empty((n, 4 * h, steps, batch), dtype)
        self.d_below = np.empty((steps, n, h, batch), dtype)
        self.room = np.empty((2, n, 4 * h, batch), dtype)
        self.spare = np.empty((3, n, h, batch), dtype)

    def _matrices(self, flat: np.ndarray) -> list[np.ndarray]:
        """Views of the layers' matrices and of the output's row in ``flat``, one per network."""
        views, start = [], 0
        for width in self.widths:
            size = 4 * self.hidden * (width + 2 + self.hidden)
            views.append(flat[..., start : start + size].reshape(*flat.shape[:-1], 4 * self.hidden, -1))
            start += size
        return [*views, flat[..., None, start:]]

    def _gate_order(self) -> np.ndarray:
        """Row of each own gate row in the tensors; it swaps the last two gates, so it is its own inverse."""
        return np.arange(4 * self.hidden).reshape(4, -1)[[0, 1, 3, 2]].ravel()

    def pack(self, model: Mapping[str, np.ndarray], row: np.ndarray) -> None:
        """Write the named tensors of one network into ``row``."""
        *layers, out = self._matrices(row)
        for k, matrix in enumerate(layers):
            parts = [model[f"lstm.{name}_l{k}"] for name in ("weight_ih", "bias_ih", "bias_hh", "weight_hh")]
            matrix[:] = np.column_stack(parts)[self._gate_order()]
        out[0, :-1], out[0, -1] = model["fc.weight"][0], model["fc.bias"][0]

    def unpacked(self, row: np.ndarray) -> dict[str, np.ndarray]:
        """The named tensors that ``row`` holds."""
        *layers, out = self._matrices(row)
        tensors = {}
        for k, (matrix, width) in enumerate(zip(layers, self.widths, strict=True)):
            matrix = matrix[self._gate_order()]
            tensors[f"lstm.weight_ih_l{k}"] = matrix[:, :width].copy()
            tensors[f"lstm.weight_hh_l{k}"] = matrix[:, width + 2 :].copy()
            tensors[f"lstm.bias_ih_l{k}"], tensors[f"lstm.bias_hh_l{k}"] = matrix[:, width].copy(), matrix[:, width + 1].copy()
        return tensors | {"fc.weight": out[:, :-1].copy(), "fc.bias": out[0, -1:].copy()}

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Outputs (networks, batch) for ``x`` of shape (steps, networks, batch)."""
        n, h, last = x.shape[1], self.hidden, self.steps - 1
        self.inputs[0][:n, 0] = x.swapaxes(0, 1)
        product = self.spare[0, :n]
        for k in range(self.layers):
            # One tanh gives every gate: sigmoid(z) = tanh(z / 2) / 2 + 1 / 2.
            weights, inputs, own = self.weights[k][:n] * self.half, self.inputs[k][:n], self.widths[k] + 2
            for t in range(self.steps):
                gates, cell, cell_tanh = self.gates[k, t, :n], self.cells[k, t, :n], self.cells_tanh[k, t, :n]
                if t > 0:
                    np.matmul(weights, inputs[:, :, t], out=gates)
                else:  # starts from a zero state
                    np.matmul(weights[:, :, :own], inputs[:, :own, t], out=gates)
                np.tanh(gates, out=gates)
                sigmoids = gates[:, : 3 * h]
                sigmoids *= 0.5
                sigmoids += 0.5
                np.multiply(gates[:, :h], gates[:, 3 * h :], out=cell)
                if t > 0:
                    cell += np.multiply(gates[:, h : 2 * h], self.cells[k, t - 1, :n], out=product)
                np.tanh(cell, out=cell_tanh)
                np.multiply(gates[:, 2 * h : 3 * h], cell_tanh, out=product)
                if t < last:
                    inputs[:, own:, t + 1] = product
                if k < self.layers - 1:
                    self.inputs[k + 1][:n, :h, t] = product
                elif t == last:
                    self.top[:n, :h] = product
        return np.matmul(self.weights[-1][:n], self.top[:n])[:, 0]

    def backward(self, dy: np.ndarray) -> None:
        """Set ``grads`` for d(loss)/d(output) = ``dy`` of shape (networks, batch)."""
        n, h, last = len(dy), self.hidden, self.steps - 1
        dy = dy[:, None].astype(self.values.dtype, copy=False)
        np.matmul(dy, self.top[:n].swapaxes(1, 2), out=self.slopes[-1][:n])
        d_gates, (room, parts), below = self.d_gates[:n], self.room[:, :n], self.d_below[:, :n]
        d_cell, product, d_hidden = self.spare[:, :n]
        for k in reversed(range(self.layers)):
            own, top = self.widths[k] + 2, k == self.layers - 1
            back = np.ascontiguousarray(self.weights[k][:n, :, own:].swapaxes(1, 2))
            for t in reversed(range(self.steps)):
                gates, cell_tanh = self.gates[k, t, :n], self.cells_tanh[k, t, :n]
                i, o, g = gates[:, :h], gates[:, 2 * h : 3 * h], gates[:, 3 * h :]
                if t == last:
                    d_out = self.weights[-1][:n, 0, :-1, None] * dy if top else below[t]
                else:
                    d_out = np.matmul(back, d_gates[:, :, t + 1], out=d_hidden)
                    if not top:
                        d_out += below[t]
                np.multiply(cell_tanh, cell_tanh, out=product)
                np.subtract(1.0, product, out=product)
                product *= o
                product *= d_out
                if t == last:
                    d_cell[:] = product
                else:
                    d_cell *= self.gates[k, t + 1, :n, h : 2 * h]
                    d_cell += product
                # Slopes of the activations: s (1 - s) of the sigmoids, 1 - g^2 of the tanh.
                np.multiply(gates, gates, out=room)
                np.subtract(gates[:, : 3 * h], room[:, : 3 * h], out=room[:, : 3 * h])
                np.subtract(1.0, room[:, 3 * h :], out=room[:, 3 * h :])
                np.multiply(d_cell, g, out=parts[:, :h])
                np.multiply(d_cell, self.cells[k, t - 1, :n] if t > 0 else 0.0, out=parts[:, h : 2 * h])
                np.multiply(d_out, cell_tanh, out=parts[:, 2 * h : 3 * h])
                np.multiply(d_cell, i, out=parts[:, 3 * h :])
                np.multiply(parts, room, out=d_gates[:, :, t])
            flat = d_gates.reshape(n, 4 * h, -1)
            np.matmul(flat, self.inputs[k][:n].reshape(n, own + h, -1).swapaxes(1, 2), out=self.slopes[k][:n])
            if k > 0:
                into = np.ascontiguousarray(self.weights[k][:n, :, :h].swapaxes(1, 2))
                for t in range(self.steps):
                    np.matmul(into, d_gates[:, :, t], out=below[t])


def mse_grad(y: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error and its gradient with respect to ``y``."""
    diff = y - target.astype(y.dtype, copy=False)
    return float(np.mean(diff * diff)), (2.0 / diff.shape[0]) * diff


class Adam:
    """Adam with bias correction over rows of values; the learning rate is set per step.

    The moments are kept without their factors 1 - beta, which the step size makes up for.
    """

    BLOCK = 1 << 14  # values taken at once, few enough to stay in the processor's cache

    def __init__(self, values: np.ndarray, betas=ADAM_BETAS, eps: float = ADAM_EPS):
        self.values, self.first, self.second = values, np.zeros_like(values), np.zeros_like(values)
        self.steps = np.zeros(len(values), dtype=np.int64)
        self.betas, self.eps = betas, eps

    def step(self, grads: np.ndarray, lr: float, rows: int) -> None:
        """One step of the first ``rows`` rows; ``grads`` is overwritten."""
        self.steps[:rows] += 1
        b1, b2 = self.betas
        root = np.sqrt((1.0 - b2) / (1.0 - b2 ** self.steps[:rows]))
        rate = (lr * (1.0 - b1) / (1.0 - b1 ** self.steps[:rows]) / root)[:, None].astype(self.values.dtype)
        eps = (self.eps / root)[:, None].astype(self.values.dtype)
        for start in range(0, self.values.shape[1], self.BLOCK):
            value, m, v, grad = (a[:rows, start : start + self.BLOCK] for a in (self.values, self.first, self.second, grads))
            m *= b1
            m += grad
            v *= b2
            grad *= grad
            v += grad
            np.sqrt(v, out=grad)
            grad += eps
            np.divide(m, grad, out=grad)
            grad *= rate
            value -= grad


def step_lr(lr: float, epoch: int, step_size: int, gamma: float) -> float:
    """Learning rate of 0-based ``epoch`` under a step schedule."""
    return float(lr * gamma ** (epoch // step_size))


def predict_batched(params: Mapping[str, np.ndarray], x: np.ndarray, num_layers: int, batch: int = 4096) -> np.ndarray:
    """Forward pass over many samples in bounded-memory chunks."""
    if len(x) == 0:
        return np.zeros(0, dtype=np.float64)
    return np.concatenate([forward(params, x[s : s + batch], num_layers) for s in range(0, len(x), batch)])


def batch_mean_mse(params, x: np.ndarray, y: np.ndarray, num_layers: int, batch_size: int) -> tuple[float, float]:
    """(plain MSE, unweighted mean of per-batch MSEs over batches in order); NaN when empty."""
    if len(x) == 0:
        return float("nan"), float("nan")
    pred = predict_batched(params, x, num_layers)
    sq = (pred - y) ** 2
    means = [float(np.mean(sq[s : s + batch_size])) for s in range(0, len(sq), batch_size)]
    return float(np.mean(sq)), float(np.mean(means))


def train_epoch(networks: Networks, adam: Adam, xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], batch_size: int, lr: float) -> list[list[float]]:
    """One pass of every network over its own samples, in their order; returns the loss of each batch per network.

    Networks come with the longest samples first. A last, shorter batch is filled up with samples that count nothing.
    """
    sizes = np.array([len(y) for y in ys])
    batches = -(-sizes // batch_size)
    x = np.zeros((networks.steps, len(xs), batches[0] * batch_size), dtype=networks.values.dtype)
    y = np.zeros(x.shape[1:], dtype=x.dtype)
    for g, n in enumerate(sizes):
        x[:, g, :n], y[g, :n] = xs[g].T, ys[g]
    losses = [[] for _ in xs]
    for k in range(batches[0]):
        rows, part = int(np.count_nonzero(batches > k)), slice(k * batch_size, (k + 1) * batch_size)
        counts = np.minimum(sizes[:rows] - k * batch_size, batch_size)[:, None]
        miss = networks.forward(x[:, :rows, part]) - y[:rows, part]
        miss *= np.arange(batch_size) < counts
        for own, loss in zip(losses, np.sum(miss * miss, axis=1) / counts[:, 0]):
            own.append(float(loss))
        networks.backward(miss * (2.0 / counts))
        adam.step(networks.grads, lr, rows)
    return losses


def fit(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_valid: np.ndarray,
    y_valid: np.ndarray,
    hidden: int,
    num_layers: int,
    lr: float,
    epochs: int,
    step_size: int,
    gamma: float,
    batch_size: int,
    rng: np.random.Generator,
    dtype=np.float32,
):
    """Mini-batch Adam on MSE with a step schedule, validating after every epoch.

    Returns ``(params, history)`` where history holds per-epoch ``lr``, ``val_loss``
    (plain MSE on the validation rows), ``val_batch_loss`` (mean of batch means) and the
    per-batch training losses of every epoch. Training and per-epoch validation run in
    ``dtype`` (32-bit by default, like the stored weights).
    """
    return fit_together([(x_train, y_train, x_valid, y_valid, rng)], hidden, num_layers, lr, epochs, step_size, gamma, batch_size, dtype)[0]


def side_by_side(hidden: int) -> int:
    """How many networks of this size gain from training side by side; more would leave the processor's cache."""
    return max(1, 96 // hidden)


def fit_together(
    series: Sequence[tuple], hidden: int, num_layers: int, lr: float, epochs: int, step_size: int, gamma: float, batch_size: int, dtype=np.float32
) -> list[tuple[dict, dict]]:
    """:func:`fit` for several series, each ``(x_train, y_train, x_valid, y_valid, rng)``; the results are those of single fits.

    Small networks spend most of their time between array operations, so they train side by side and share them.
    """
    fitted, width = {}, side_by_side(hidden)
    longest_first = sorted(range(len(series)), key=lambda j: -len(series[j][1]))
    for start in range(0, len(series), width):
        places = longest_first[start : start + width]
        own = [series[j] for j in places]
        models = [init_params(rng, hidden, num_layers, dtype=dtype) for *_, rng in own]
        networks = Networks(models, num_layers, own[0][0].shape[1], batch_size)
        adam = Adam(networks.values)
        histories = [{"lr": [], "val_loss": [], "val_batch_loss": [], "train_batch_loss": []} for _ in own]
        for epoch in range(epochs):
            rate = step_lr(lr, epoch, step_size, gamma)
            orders = [rng.permutation(len(y)) for _, y, _, _, rng in own]
            losses = train_epoch(networks, adam, [s[0][o] for s, o in zip(own, orders)], [s[1][o] for s, o in zip(own, orders)], batch_size, rate)
            for history, values, (_, _, x_valid, y_valid, _), loss in zip(histories, networks.values, own, losses, strict=True):
                mse, batch_mse = batch_mean_mse(networks.unpacked(values), x_valid, y_valid, num_layers, batch_size)
                history["lr"].append(rate)
                history["val_loss"].append(mse)
                history["val_batch_loss"].append(batch_mse)
                history["train_batch_loss"].append(loss)
        fitted |= {j: (networks.unpacked(values), history) for j, values, history in zip(places, networks.values, histories, strict=True)}
    return [fitted[j] for j in range(len(series))]
