"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class BidirectionalGru:
    """Scores sequences of input vectors: one logit for each sequence.

    Inputs have the shape (steps, sequences, inputs). ``mask`` is true for real steps; the
    attention leaves out the others.
    """

    def __init__(self, inputs: int, hidden: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"attend": draw(2 * hidden), "score": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"x{way}": draw(inputs, 3 * hidden), f"h{way}": draw(hidden, 3 * hidden), f"b{way}": np.zeros(3 * hidden, np.float32)}

    def _run(self, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states of one direction, in the order in which it reads."""
        w, n = self.weights, self.hidden
        given = x @ w[f"x{way}"] + w[f"b{way}"]
        state = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((len(x), x.shape[1], n), np.float32)
        for t in range(len(x)):
            own = state @ w[f"h{way}"]
            gates = _sigmoid(given[t, :, : 2 * n] + own[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            new = np.tanh(given[t, :, 2 * n :] + reset * own[:, 2 * n :])
            if keep is not None:
                keep.append((state, own[:, 2 * n :], reset, update, new))
            state = new + update * (state - new)
            out[t] = state
        return out

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        focus = np.where(mask, states @ self.weights["attend"], -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return focus, (focus[:, :, None] * states).sum(axis=0)

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run("f", x, None), self._run("b", x[::-1], None)[::-1]], axis=2)
        return self._pool(states, mask)[1] @ self.weights["score"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, n = self.weights, self.hidden
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run("f", x, kept["f"]), self._run("b", x[::-1], kept["b"])[::-1]], axis=2)
        focus, pooled = self._pool(states, mask)
        off = (_sigmoid(pooled @ w["score"] + w["bias"]) - labels)[:, None].astype(np.float32) / len(labels)
        out = {"score": (off * pooled).sum(axis=0), "bias": off.sum(axis=0)}
        by_pool = off * w["score"]
        by_focus = (states * by_pool).sum(axis=2)
        by_focus = focus * (by_focus - (focus * by_focus).sum(axis=0))
        out["attend"] = np.einsum("tb,tbh->h", by_focus, states)
        by_states = focus[:, :, None] * by_pool + by_focus[:, :, None] * w["attend"]
        for way, part, order in (("f", by_states[:, :, :n], x), ("b", by_states[::-1, :, n:], x[::-1])):
            by_given = np.empty((*x.shape[:2], 3 * n), np.float32)
            by_h = np.zeros((n, 3 * n), np.float32)
            later = np.zeros((x.shape[1], n), np.float32)
            for t in range(len(x) - 1, -1, -1):
                state, own, reset, update, new = kept[way][t]
                later = later + part[t]
                by_new = later * (1 - update) * (1 - new * new)
                by_own = np.concatenate([by_new * own * reset * (1 - reset), later * (state - new) * update * (1 - update), by_new * reset], axis=1)
                by_given[t, :, : 2 * n], by_given[t, :, 2 * n :] = by_own[:, : 2 * n], by_new
                by_h += state.T @ by_own
                later = later * update + by_own @ w[f"h{way}"].T
            out |= {f"x{way}": np.einsum("tbi,tbg->ig", order, by_given), f"h{way}": by_h, f"b{way}": by_given.sum(axis=(0, 1))}
        return out

    def fit(self, batches, rate: float = 0.01) -> None:
        """Adam steps over (inputs, mask, labels) batches."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, batch in enumerate(batches, 1):
            for k, g in self.gradients(*batch).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
