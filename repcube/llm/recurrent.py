"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentiveGru:
    """Scores sequences of feature vectors.

    Two gated recurrent units read a sequence forwards and backwards; attention
    weighs their states at all steps, and the weighted state gives one logit.
    Gates are laid out as update, reset, candidate.
    """

    def __init__(self, features: int, units: int = 8, attention: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.units = units
        self.weights = {
            "input": draw(0, 0.5, (2, features, 3 * units)),
            "state": draw(0, 0.3, (2, units, 3 * units)),
            "shift": np.zeros((2, 3 * units)),
            "look": draw(0, 0.5, (2 * units, attention)),
            "worth": draw(0, 0.5, attention),
            "out": draw(0, 0.5, 2 * units),
            "base": np.zeros(1),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _read(self, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions at every step; steps without a token keep the state."""
        n, steps, _ = x.shape
        u, w = self.units, self.weights
        states = np.zeros((steps, n, 2 * u), x.dtype)
        for way in (0, 1):
            given = np.ascontiguousarray((x @ w["input"][way] + w["shift"][way]).transpose(1, 0, 2))
            gates, candidate = np.ascontiguousarray(w["state"][way][:, : 2 * u]), np.ascontiguousarray(w["state"][way][:, 2 * u :])
            h = np.zeros((n, u), x.dtype)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                both = sigmoid(given[t, :, : 2 * u] + h @ gates)
                update, reset = both[:, :u] * mask[:, t, None], both[:, u:]
                new = np.tanh(given[t, :, 2 * u :] + (reset * h) @ candidate)
                if trace is not None:
                    trace.append((way, t, both, new, h))
                h = h + update * (new - h)
                states[t, :, way * u : (way + 1) * u] = h
        return states.transpose(1, 0, 2)

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = np.tanh(states @ self.weights["look"])
        worth = np.where(mask > 0, look @ self.weights["worth"], -1e9)
        share = np.exp(worth - worth.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return look, share, np.einsum("nt,ntu->nu", share, states)

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """One logit for each sequence; ``x`` is (sequences, steps, features), ``mask`` is 1 where a token stands."""
        return self._pool(self._read(x, mask), mask)[2] @ self.weights["out"] + self.weights["base"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss for all weights."""
        u, w, trace = self.units, self.weights, []
        states = self._read(x, mask, trace)
        look, share, pooled = self._pool(states, mask)
        error = (sigmoid(pooled @ w["out"] + w["base"]) - labels) / len(labels)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"], grad["base"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = np.outer(error, w["out"])
        to_share = np.einsum("nu,ntu->nt", to_pooled, states)
        to_worth = share * (to_share - (share * to_share).sum(axis=1, keepdims=True))
        grad["worth"] = np.einsum("nt,nta->a", to_worth, look)
        to_look = to_worth[:, :, None] * w["worth"] * (1 - look**2)
        grad["look"] = np.einsum("ntu,nta->ua", states, to_look)
        to_states = share[:, :, None] * to_pooled[:, None] + to_look @ w["look"].T
        carried = np.zeros((2, len(x), u), x.dtype)
        for way, t, both, new, h in reversed(trace):
            update, reset = both[:, :u], both[:, u:]
            on = mask[:, t, None]
            down = carried[way] + to_states[:, t, way * u : (way + 1) * u]
            to_new = down * update * on * (1 - new**2)
            to_mixed = to_new @ w["state"][way][:, 2 * u :].T
            to_gates = np.concatenate([down * (new - h) * on * update * (1 - update), to_mixed * h * reset * (1 - reset)], axis=1)
            to_given = np.concatenate([to_gates, to_new], axis=1)
            grad["input"][way] += x[:, t].T @ to_given
            grad["shift"][way] += to_given.sum(axis=0)
            grad["state"][way] += np.concatenate([h.T @ to_gates, (reset * h).T @ to_new], axis=1)
            carried[way] = down * (1 - update * on) + to_mixed * reset + to_gates @ w["state"][way][:, : 2 * u].T
        return grad

    def fit(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.01, seed: int = 0) -> None:
        """Train with Adam over shuffled batches."""
        draw, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at : at + batch], step + 1
                for k, g in self.gradients(x[rows], mask[rows], labels[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)
                    self.weights[k] = (self.weights[k] - rate * change).astype(np.float32)
