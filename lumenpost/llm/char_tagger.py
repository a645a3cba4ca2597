"""A bidirectional character LSTM with a CRF on top, trained and run in numpy.

Texts are read as rows of character classes.  Two LSTMs, one from each side,
score the tags of every character; the CRF's transition scores make tag runs
consistent.  Training follows the gradient of the CRF's log-likelihood.
"""

from __future__ import annotations

import numpy as np

#: Characters with a class of their own; letters and digits share one for each kind.
OWN_CLASS = " \n\t@.-+()_%=:/\"',#"
CLASSES = len(OWN_CLASS) + 5


def _class_of(char: str) -> int:
    if char in OWN_CLASS:
        return OWN_CLASS.index(char)
    kind = 0 if "0" <= char <= "9" else 1 if char.islower() else 2 if char.isupper() else 3
    return len(OWN_CLASS) + kind


_TABLE = np.array([_class_of(chr(i)) for i in range(1024)], np.int64)
PADDING = CLASSES - 1


def char_classes(text: str) -> np.ndarray:
    """The class of each character; those beyond the table count as lower-case letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.where(codes < 1024, _TABLE[np.minimum(codes, 1023)], len(OWN_CLASS) + 1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharTagger:
    """Tags the characters of equally long rows of classes, ``(rows, length)``."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.params = {"out": rng.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags),
                       "next": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.params[side + "_in"] = rng.normal(0, 0.3, (CLASSES, 4 * hidden))
            self.params[side + "_in"][:, hidden:2 * hidden] += 1  # forget gates start open
            self.params[side + "_own"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def _read(self, rows, side):
        """Hidden states, and what the way back needs, in reading order."""
        h = self.hidden
        state = cell = np.zeros((len(rows), h), np.float32)
        states, kept = [], []
        for column in rows.T:
            z = self.params[side + "_in"][column] + state @ self.params[side + "_own"]
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, prior = cell, state
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h:] * squashed
            states.append(state)
            kept.append((column, gates, new, before, prior, squashed))
        return np.stack(states, 1), kept

    def _back(self, grad, kept, side, grads):
        h = self.hidden
        d_state = d_cell = np.zeros_like(grad[:, 0])
        for t in range(len(kept) - 1, -1, -1):
            column, gates, new, before, prior, squashed = kept[t]
            i, f, o = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            d_state = d_state + grad[:, t]
            d_cell = d_cell + d_state * o * (1 - squashed ** 2)
            z = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f),
                                d_state * squashed * o * (1 - o), d_cell * i * (1 - new ** 2)], 1)
            np.add.at(grads[side + "_in"], column, z)
            grads[side + "_own"] += prior.T @ z
            d_state, d_cell = z @ self.params[side + "_own"].T, d_cell * f

    def _scores(self, rows):
        left, kept_left = self._read(rows, "left")
        right, kept_right = self._read(rows[:, ::-1], "right")
        both = np.concatenate([left, right[:, ::-1]], 2)
        return both @ self.params["out"] + self.params["bias"], both, kept_left, kept_right

    def _gradient(self, rows, tags):
        scores, both, kept_left, kept_right = self._scores(rows)
        follow, n, length = self.params["next"], *rows.shape
        ahead, back = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(scores[:, t] + _log_sum(ahead[-1][:, :, None] + follow, 1))
        for t in range(length - 1, 0, -1):
            back.append(_log_sum(follow + (scores[:, t] + back[-1])[:, None, :], 2))
        back = back[::-1]
        total = _log_sum(ahead[-1], 1)[:, None]
        grads = {k: np.zeros_like(v) for k, v in self.params.items()}
        wrong = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None])
        wrong -= np.eye(self.tags, dtype=np.float32)[tags]
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + follow + (scores[:, t] + back[t])[:, None, :] - total[:, None]
            grads["next"] += np.exp(pair).sum(0)
            np.add.at(grads["next"], (tags[:, t - 1], tags[:, t]), -1)
        grads["bias"] += wrong.sum((0, 1))
        grads["out"] += np.einsum("nth,ntk->hk", both, wrong)
        d_both = wrong @ self.params["out"].T
        self._back(d_both[:, :, :self.hidden], kept_left, "left", grads)
        self._back(d_both[:, ::-1, self.hidden:], kept_right, "right", grads)
        return {k: g / n for k, g in grads.items()}

    def fit(self, rows, tags, steps: int = 160, batch: int = 48, rate: float = 0.03, seed: int = 2):
        """Train on labelled rows with Adam; the same input gives the same model."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        spread = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(rows), batch)
            for k, g in self._gradient(rows[pick], tags[pick]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                slope = mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)
                self.params[k] -= (rate * (1 - step / (steps + 1)) * slope).astype(np.float32)
        return self

    def tag(self, rows) -> np.ndarray:
        """The best sequence of tags for each row."""
        if not len(rows):
            return np.zeros(rows.shape, np.int64)
        scores, follow = self._scores(rows)[0], self.params["next"]
        best, came = scores[:, 0], []
        for t in range(1, rows.shape[1]):
            paths = best[:, :, None] + follow
            came.append(paths.argmax(1))
            best = scores[:, t] + paths.max(1)
        out = [best.argmax(1)]
        for step in reversed(came):
            out.append(step[np.arange(len(rows)), out[-1]])
        return np.stack(out[::-1], 1)
