"""A character-level bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags every character of equally long windows of character classes."""

    def __init__(self, classes: int, tags: int, hidden: int = 12, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.params = {
            "read": draw.normal(0, 0.3, (2, classes, 4 * hidden)),  # of both directions: class to gates
            "keep": draw.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),  # last state to gates
            "emit": draw.normal(0, 0.3, (2 * hidden, tags)),
            "bias": np.zeros(tags),
            "first": np.zeros(tags),
            "move": np.zeros((tags, tags)),
        }
        self.params["read"][:, :, hidden : 2 * hidden] += 1  # remember at first

    def emissions(self, x: np.ndarray, store: list | None = None) -> np.ndarray:
        """Score of every tag at every character: (windows, characters, tags)."""
        p, size = self.params, self.hidden
        both = np.stack([x, x[:, ::-1]])
        h = c = np.zeros((2, len(x), size), p["keep"].dtype)
        states = np.empty((2, *x.shape, size), p["keep"].dtype)
        for t in range(x.shape[1]):
            z = np.stack([p["read"][d][both[d, :, t]] for d in (0, 1)]) + h @ p["keep"]
            gates, new = _sigmoid(z[..., : 3 * size]), np.tanh(z[..., 3 * size :])
            enter, stay, leave = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
            before, c = (h, c), stay * c + enter * new
            out = np.tanh(c)
            h = leave * out
            states[:, :, t] = h
            if store is not None:
                store.append((*before, enter, stay, leave, new, out))
        joined = np.concatenate([states[0], states[1][:, ::-1]], axis=-1)
        if store is not None:
            store.append((both, joined))
        return joined @ p["emit"] + p["bias"]

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences ``y``, and its gradient."""
        p, size, (n, length) = self.params, self.hidden, x.shape
        store: list = []
        e = self.emissions(x, store)
        both, joined = store.pop()
        ahead, back = np.empty_like(e), np.zeros_like(e)
        ahead[:, 0] = p["first"] + e[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + p["move"], 1) + e[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _log_sum(p["move"] + (e[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        rows, at = np.arange(n)[:, None], np.arange(length)[None]
        right = e[rows, at, y].sum(axis=1) + p["first"][y[:, 0]] + p["move"][y[:, :-1], y[:, 1:]].sum(axis=1)
        down_e = np.exp(ahead + back - total[:, None, None])
        down_e[rows, at, y] -= 1
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + p["move"] + (e[:, t] + back[:, t])[:, None, :] - total[:, None, None]
            grad["move"] += np.exp(pair).sum(axis=0)
        np.subtract.at(grad["move"], (y[:, :-1], y[:, 1:]), 1)
        grad["first"] = down_e[:, 0].sum(axis=0)
        grad["bias"] = down_e.sum(axis=(0, 1))
        grad["emit"] = joined.reshape(-1, 2 * size).T @ down_e.reshape(-1, self.tags)
        wide = down_e @ p["emit"].T
        from_above = np.stack([wide[..., :size], wide[:, ::-1, size:]])
        down_h = down_c = np.zeros((2, n, size))
        for t in range(length - 1, -1, -1):
            last, cell, enter, stay, leave, new, out = store[t]
            down_h = down_h + from_above[:, :, t]
            down_c = down_c + down_h * leave * (1 - out**2)
            gates = [
                down_c * new * enter * (1 - enter),
                down_c * cell * stay * (1 - stay),
                down_h * out * leave * (1 - leave),
                down_c * enter * (1 - new**2),
            ]
            down_z = np.concatenate(gates, axis=-1)
            for d in (0, 1):
                np.add.at(grad["read"][d], both[d, :, t], down_z[d])
            grad["keep"] += last.transpose(0, 2, 1) @ down_z
            down_h = down_z @ p["keep"].transpose(0, 2, 1)
            down_c = down_c * stay
        return float((total - right).mean()), {k: g / n for k, g in grad.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 480, batch: int = 64, rate: float = 0.02, seed: int = 3) -> None:
        """Adam over random batches; afterwards the weights are kept in single precision."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = draw.integers(0, len(x), batch)
            _, grad = self.loss(x[pick], y[pick])
            norm = max(1.0, sum(float((g**2).sum()) for g in grad.values()) ** 0.5 / 5)
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g / norm
                square[k] = 0.99 * square[k] + 0.01 * (g / norm) ** 2
                self.params[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of every window."""
        e, move = self.emissions(x), self.params["move"]
        best, came = self.params["first"] + e[:, 0], np.empty(e.shape, np.int8)
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + move
            came[:, t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + e[:, t]
        tags, rows = np.empty(x.shape, np.int8), np.arange(len(x))
        tags[:, -1] = best.argmax(axis=1)
        for t in range(x.shape[1] - 1, 0, -1):
            tags[:, t - 1] = came[rows, t, tags[:, t]]
        return tags
