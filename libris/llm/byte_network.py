"""A small bidirectional gated recurrent network over bytes, in NumPy.

Two layers read a piece of text, one from each end. Each keeps ``HIDDEN`` values and one gate
that decides, value by value, how much of the past a byte replaces. At every byte the states of
both layers give label probabilities. Training is by backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
#: Bytes that one pass of the network reads; longer texts are cut into pieces.
PIECE = 64
#: Gate input of the padding byte 0: the gate stays shut, so padding leaves no trace.
_SHUT = -30.0

Parameters = dict[str, np.ndarray]


def new_parameters(labels: int, seed: int) -> Parameters:
    rng = np.random.default_rng(seed)
    out = {}
    for way in "fb":
        out[f"in_{way}"] = rng.normal(0, 0.3, (256, 2 * HIDDEN)).astype(np.float32)
        out[f"gate_{way}"] = rng.normal(0, 0.3, (HIDDEN, HIDDEN)).astype(np.float32)
        out[f"state_{way}"] = rng.normal(0, 0.3, (HIDDEN, HIDDEN)).astype(np.float32)
        out[f"out_{way}"] = rng.normal(0, 0.3, (HIDDEN, labels)).astype(np.float32)
        out[f"in_{way}"][0] = _SHUT
    out["bias"] = np.zeros(labels, np.float32)
    return out


def _step(p: Parameters, way: str, byte: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    given = p[f"in_{way}"][byte]
    gate = np.tanh((given[:, :HIDDEN] + h @ p[f"gate_{way}"]) * np.float32(0.5))
    gate += 1
    gate *= np.float32(0.5)
    new = np.tanh(given[:, HIDDEN:] + (gate * h) @ p[f"state_{way}"])
    return gate, new, h + gate * (new - h)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def label_pieces(p: Parameters, pieces: np.ndarray) -> np.ndarray:
    """Sum of the label probabilities of all bytes of each piece (rows of ``PIECE`` bytes)."""
    h = np.zeros((len(pieces), HIDDEN), np.float32)
    columns = np.ascontiguousarray(pieces.T)
    forward = []
    for byte in columns:
        _, _, h = _step(p, "f", byte, h)
        forward.append(h @ p["out_f"] + p["bias"])
    h = np.zeros_like(h)
    total = np.zeros((len(pieces), len(p["bias"])), np.float32)
    for byte, scores in zip(columns[::-1], forward[::-1]):
        _, _, h = _step(p, "b", byte, h)
        total += _softmax(scores + h @ p["out_b"]) * (byte != 0)[:, None]
    return total


def _gradients(p: Parameters, pieces: np.ndarray, labels: np.ndarray) -> Parameters:
    """Gradient of the mean cross-entropy over all bytes, by backpropagation through time."""
    columns = pieces.T
    trace, states = {}, {}
    for way, order in (("f", range(PIECE)), ("b", range(PIECE - 1, -1, -1))):
        h, trace[way], states[way] = np.zeros((len(pieces), HIDDEN), np.float32), [], [None] * PIECE
        for t in order:
            gate, new, after = _step(p, way, columns[t], h)
            trace[way].append((t, h, gate, new))
            h = states[way][t] = after
    ahead, behind = np.stack(states["f"]), np.stack(states["b"])
    error = _softmax(ahead @ p["out_f"] + behind @ p["out_b"] + p["bias"])
    error[:, np.arange(len(pieces)), labels] -= 1
    error *= ((columns != 0) / max((columns != 0).sum(), 1)).astype(np.float32)[:, :, None]
    grads = {"bias": error.sum(axis=(0, 1))}
    for way, seen in (("f", ahead), ("b", behind)):
        grads[f"out_{way}"] = np.einsum("tnh,tnl->hl", seen, error)
        grads[f"gate_{way}"], grads[f"state_{way}"] = np.zeros((2, HIDDEN, HIDDEN), np.float32)
        of_input = np.zeros((PIECE, len(pieces), 2 * HIDDEN), np.float32)
        back = np.zeros((len(pieces), HIDDEN), np.float32)
        for t, h, gate, new in reversed(trace[way]):
            back = back + error[t] @ p[f"out_{way}"].T
            d_new = back * gate * (1 - new * new)
            d_gated = d_new @ p[f"state_{way}"].T
            d_gate = (back * (new - h) + d_gated * h) * gate * (1 - gate)
            grads[f"state_{way}"] += (gate * h).T @ d_new
            grads[f"gate_{way}"] += h.T @ d_gate
            of_input[t, :, :HIDDEN], of_input[t, :, HIDDEN:] = d_gate, d_new
            back = back * (1 - gate) + d_gated * gate + d_gate @ p[f"gate_{way}"].T
        order = np.argsort(columns, axis=None, kind="stable")
        present, first = np.unique(columns.reshape(-1)[order], return_index=True)
        grads[f"in_{way}"] = np.zeros_like(p[f"in_{way}"])
        grads[f"in_{way}"][present] = np.add.reduceat(of_input.reshape(-1, 2 * HIDDEN)[order], first)
        grads[f"in_{way}"][0] = 0
    return grads


def train(pieces: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 500, batch: int = 256,
          rate: float = 0.02, seed: int = 7) -> Parameters:
    """Fit the network to labelled pieces. Equal input gives equal parameters."""
    p, rng = new_parameters(n_labels, seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(pieces), batch)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in _gradients(p, pieces[chosen], labels[chosen]).items():
            g = np.clip(g, -1, 1)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            p[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return p
