"""Small neural networks in NumPy, run inside Spark tasks on Arrow batches.

Two architectures are defined by parameter shapes and a forward/backward
pass:

* ``dense``: 784 -> 80 -> 80 -> 10, ReLU between layers, softmax output
  (parameters ``d0.w, d0.b, d1.w, d1.b, d2.w, d2.b``; weights are
  ``inputs x outputs``).
* ``conv``: three blocks of 3x3 convolution (stride 1, zero padding 1),
  2x2 max-pooling and ReLU (32, 64, 128 channels), then dense 128 -> 64 ->
  classes (``c0..c2`` and ``f0..f2``; convolution weights are
  ``out x in x 3 x 3``).

Both end in class scores; the loss is the mean cross-entropy of the true
class.  Optimisers (plain SGD, SGD with momentum and weight decay, Adam) keep
their state in dictionaries of arrays next to the parameters, so that states
from several tasks can be averaged like the parameters themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Params = dict[str, np.ndarray]


# ---------------------------------------------------------------- architectures

@dataclass(frozen=True)
class NetSpec:
    """An architecture: ``kind`` (``dense`` or ``conv``), input shape and the
    layer widths."""

    kind: str
    input_shape: tuple[int, ...]
    widths: tuple[int, ...]
    classes: int
    hidden: tuple[int, ...] = field(default=())

    def param_shapes(self) -> dict[str, tuple[int, ...]]:
        shapes: dict[str, tuple[int, ...]] = {}
        if self.kind == "dense":
            sizes = [int(np.prod(self.input_shape)), *self.widths, self.classes]
            for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
                shapes[f"d{i}.w"], shapes[f"d{i}.b"] = (a, b), (b,)
            return shapes
        channels, height, width = self.input_shape
        prev = channels
        for i, ch in enumerate(self.widths):
            shapes[f"c{i}.w"], shapes[f"c{i}.b"] = (ch, prev, 3, 3), (ch,)
            prev, height, width = ch, height // 2, width // 2
        sizes = [prev * height * width, *self.hidden, self.classes]
        for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
            shapes[f"f{i}.w"], shapes[f"f{i}.b"] = (b, a), (b,)
        return shapes


DIGIT_MLP = NetSpec("dense", (28 * 28,), (80, 80), 10)
PHOTO_CNN = NetSpec("conv", (3, 16, 16), (32, 64, 128), 9, hidden=(128, 64))


def init_params(spec: NetSpec, seed: int) -> Params:
    """Dense nets: Glorot-uniform weights, zero biases.  Convolutional nets:
    weights and biases uniform in +-1/sqrt(fan_in)."""
    rng = np.random.default_rng(seed)
    out: Params = {}
    for name, shape in spec.param_shapes().items():
        if spec.kind == "dense":
            if name.endswith(".w"):
                limit = np.sqrt(6.0 / (shape[0] + shape[1]))
                out[name] = rng.uniform(-limit, limit, shape)
            else:
                out[name] = np.zeros(shape)
        else:
            wshape = spec.param_shapes()[name[:-2] + ".w"]
            fan_in = int(np.prod(wshape[1:]))
            bound = 1.0 / np.sqrt(fan_in)
            out[name] = rng.uniform(-bound, bound, shape)
    return out


# ---------------------------------------------------------------- losses

def log_softmax(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return z - m - np.log(np.exp(z - m).sum(axis=1, keepdims=True))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def loss_and_grad(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row cross-entropy from class scores and the gradient of the batch
    mean with respect to the scores."""
    lp = log_softmax(scores)
    rows = np.arange(len(labels))
    grad = np.exp(lp)
    grad[rows, labels] -= 1.0
    return -lp[rows, labels], grad / len(labels)


# ---------------------------------------------------------------- dense network

def _dense_forward(p: Params, x: np.ndarray, n_layers: int):
    acts = [x]
    h = x
    for i in range(n_layers):
        h = h @ p[f"d{i}.w"] + p[f"d{i}.b"]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return h, acts


def _dense_backward(p: Params, acts, grad: np.ndarray, n_layers: int) -> Params:
    g: Params = {}
    for i in reversed(range(n_layers)):
        g[f"d{i}.w"] = acts[i].T @ grad
        g[f"d{i}.b"] = grad.sum(axis=0)
        if i > 0:
            grad = (grad @ p[f"d{i}.w"].T) * (acts[i] > 0)
    return g


# ---------------------------------------------------------------- convolutional network

# Values are kept with the channels last, so that patches are copied in long runs.  The four
# places of all 2x2 pooling windows stand one after the other, so that pooling takes whole blocks.

def _im2col(x: np.ndarray) -> np.ndarray:
    """``N x H x W x C`` -> ``(4*N*(H/2)*(W/2)) x (9*C)`` patches of a 3x3 window with
    zero padding 1, for each place of the pooling windows; an odd last row or column has none."""
    n, h, w, c = x.shape
    xp = np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))
    image, row, pixel, value = xp.strides
    patches = np.lib.stride_tricks.as_strided(
        xp, (2, 2, n, h // 2, w // 2, 3, 3 * c), (row, pixel, image, 2 * row, 2 * pixel, row, value), writeable=False)
    return patches.reshape(-1, 9 * c)


def _col2im(cols: np.ndarray, shape: tuple[int, int, int, int]) -> np.ndarray:
    n, h, w, c = shape
    cols = cols.reshape(2, 2, n, h // 2, w // 2, 3, 3, c)
    xp = np.zeros((n, h + 2, w + 2, c), cols.dtype)
    for y, x, dy, dx in np.ndindex(2, 2, 3, 3):
        xp[:, y + dy:y + dy + h // 2 * 2:2, x + dx:x + dx + w // 2 * 2:2] += cols[y, x, :, :, :, dy, dx]
    return xp[:, 1:-1, 1:-1]


def _patch_weights(weights: np.ndarray) -> np.ndarray:
    """Convolution weights as a ``(9*in) x out`` matrix for the patches."""
    return weights.transpose(2, 3, 1, 0).reshape(-1, len(weights))


def _conv_forward(p: Params, x: np.ndarray, spec: NetSpec):
    cache = []
    h = x.transpose(0, 2, 3, 1)
    for i, ch in enumerate(spec.widths):
        cols = _im2col(h)
        out = (cols @ _patch_weights(p[f"c{i}.w"])).reshape(4, len(h), h.shape[1] // 2, h.shape[2] // 2, ch)
        out += p[f"c{i}.b"]
        pooled = out.max(axis=0)
        cache.append((h.shape, cols, out, pooled))
        h = np.maximum(pooled, 0.0)
    flat = h.transpose(0, 3, 1, 2).reshape(len(h), -1)
    acts = [flat]
    z = flat
    n_dense = len(spec.hidden) + 1
    for i in range(n_dense):
        z = z @ p[f"f{i}.w"].T + p[f"f{i}.b"]
        if i < n_dense - 1:
            z = np.maximum(z, 0.0)
        acts.append(z)
    return z, (cache, acts, h.shape)


def _conv_backward(p: Params, state, grad: np.ndarray, spec: NetSpec) -> Params:
    cache, acts, (n, height, width, channels) = state
    g: Params = {}
    n_dense = len(spec.hidden) + 1
    for i in reversed(range(n_dense)):
        g[f"f{i}.w"] = grad.T @ acts[i]
        g[f"f{i}.b"] = grad.sum(axis=0)
        grad = grad @ p[f"f{i}.w"]
        if i > 0:
            grad = grad * (acts[i] > 0)
    grad = grad.reshape(n, channels, height, width).transpose(0, 2, 3, 1)
    for i in reversed(range(len(spec.widths))):
        in_shape, cols, out, pooled = cache[i]
        ch = spec.widths[i]
        grad = grad * (pooled > 0)
        # the gradient goes to the first maximum of each 2x2 window
        dout, free = np.empty_like(out), np.ones(pooled.shape, bool)
        for values, target in zip(out, dout):
            first = (values == pooled) & free
            np.multiply(grad, first, out=target)
            free &= ~first
        dflat = dout.reshape(-1, ch)
        g[f"c{i}.w"] = np.ascontiguousarray((cols.T @ dflat).reshape(3, 3, -1, ch).transpose(3, 2, 0, 1))
        g[f"c{i}.b"] = dflat.sum(axis=0)
        if i > 0:
            grad = _col2im(dflat @ _patch_weights(p[f"c{i}.w"]).T, in_shape)
    return g


# ---------------------------------------------------------------- public passes

def forward(spec: NetSpec, p: Params, x: np.ndarray) -> np.ndarray:
    """Class scores (logits) for a batch of flat inputs."""
    if spec.kind == "dense":
        return _dense_forward(p, x, len(spec.widths) + 1)[0]
    return _conv_forward(p, x.reshape((len(x), *spec.input_shape)), spec)[0]


def gradients(spec: NetSpec, p: Params, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, Params]:
    """Scores, per-row losses and the gradient of the mean loss."""
    if spec.kind == "dense":
        n_layers = len(spec.widths) + 1
        scores, acts = _dense_forward(p, x, n_layers)
        losses, grad = loss_and_grad(scores, y)
        return scores, losses, _dense_backward(p, acts, grad, n_layers)
    scores, state = _conv_forward(p, x.reshape((len(x), *spec.input_shape)), spec)
    losses, grad = loss_and_grad(scores, y)
    return scores, losses, _conv_backward(p, state, grad, spec)


# ---------------------------------------------------------------- optimisers

@dataclass(frozen=True)
class Optimizer:
    """``sgd`` (optionally with momentum and weight decay) or ``adam``."""

    kind: str = "sgd"
    rate: float = 0.01
    momentum: float = 0.0
    weight_decay: float = 0.0
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    def init_state(self, p: Params) -> Params:
        state: Params = {}
        if self.kind == "adam":
            for k, v in p.items():
                state[f"m:{k}"] = np.zeros_like(v)
                state[f"v:{k}"] = np.zeros_like(v)
            state["t"] = np.zeros(1)
        elif self.momentum:
            for k, v in p.items():
                state[f"m:{k}"] = np.zeros_like(v)
        return state

    def step(self, p: Params, g: Params, state: Params, rate_scale: float = 1.0) -> None:
        """Update ``p`` and ``state`` in place with gradients ``g``."""
        lr = self.rate * rate_scale
        if self.kind == "adam":
            state["t"] += 1
            t = float(state["t"][0])
            a = lr * np.sqrt(1 - self.beta2 ** t) / (1 - self.beta1 ** t)
            for k in p:
                m, v = state[f"m:{k}"], state[f"v:{k}"]
                m *= self.beta1
                m += (1 - self.beta1) * g[k]
                v *= self.beta2
                v += (1 - self.beta2) * g[k] ** 2
                p[k] -= a * m / (np.sqrt(v) + self.eps)
            return
        for k in p:
            d = g[k] + self.weight_decay * p[k] if self.weight_decay else g[k]
            if self.momentum:
                buf = state[f"m:{k}"]
                buf *= self.momentum
                buf += d
                d = buf
            p[k] -= lr * d
