"""A small gated recurrent language model in numpy.

Words are predicted in two steps, first their class and then the word within it, which costs the root
of the vocabulary. Training runs back through a window of words and carries the state into the next
window; so does scoring, so that a document's probability depends on all of its text.
"""

from __future__ import annotations

import numpy as np

END, OTHER = 0, 1  # the end of a text, and any word outside the vocabulary


def _sigmoid(x):
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


class RecurrentModel:
    """``classes`` x ``classes`` words; token ``t`` is word ``t // classes`` of class ``t % classes``."""

    def __init__(self, classes: int = 32, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(scale=0.1, size=shape).astype(np.float32)
        self.classes, self.hidden = classes, hidden
        self.weights = {
            "input": draw(classes * classes, 3 * hidden), "state": draw(hidden, 3 * hidden),
            "class": draw(hidden, classes), "class_bias": np.zeros(classes, np.float32),
            "word": draw(classes, hidden, classes), "word_bias": np.zeros((classes, classes), np.float32),
        }
        self.mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        self.spread = {name: np.zeros_like(value) for name, value in self.weights.items()}
        self.turn = 0.0

    def learnt(self) -> np.ndarray:
        """All that training changes, as one array; models that started alike are merged by its mean."""
        parts = [value.ravel() for held in (self.weights, self.mean, self.spread) for value in held.values()]
        return np.concatenate([*parts, [self.turn]]).astype(np.float64)

    def resume(self, learnt: np.ndarray) -> None:
        at = 0
        for held in (self.weights, self.mean, self.spread):
            for name, value in held.items():
                held[name] = learnt[at:at + value.size].reshape(value.shape).astype(np.float32)
                at += value.size
        self.turn = float(learnt[at])

    def _step(self, token: np.ndarray, state: np.ndarray) -> tuple:
        size = self.hidden
        state = state * (token != END)[:, None]  # every text begins afresh
        given, own = self.weights["input"][token], state @ self.weights["state"]
        gates = _sigmoid(given[:, :2 * size] + own[:, :2 * size])
        reset, keep = gates[:, :size], gates[:, size:]
        new = np.tanh(given[:, 2 * size:] + reset * own[:, 2 * size:])
        return (1 - keep) * new + keep * state, (token, state, own, reset, keep, new)

    def _output(self, states: np.ndarray, targets: np.ndarray, slope: dict | None = None) -> tuple:
        """Natural log-probabilities of the targets and, for training, the slope by state."""
        w, back = self.weights, np.zeros_like(states)
        group, word = targets % self.classes, targets // self.classes
        rows = np.arange(len(targets))
        first = _log_softmax(states @ w["class"] + w["class_bias"])
        total = first[rows, group]
        if slope is not None:
            error = np.exp(first)
            error[rows, group] -= 1
            slope["class"] += states.T @ error
            slope["class_bias"] += error.sum(axis=0)
            back += error @ w["class"].T
        order = np.argsort(group, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
            c = group[at[0]]
            second = _log_softmax(states[at] @ w["word"][c] + w["word_bias"][c])
            local = np.arange(len(at))
            total[at] += second[local, word[at]]
            if slope is not None:
                error = np.exp(second)
                error[local, word[at]] -= 1
                slope["word"][c] += states[at].T @ error
                slope["word_bias"][c] += error.sum(axis=0)
                back[at] += error @ w["word"][c].T
        return total, back

    def train(self, texts: list[np.ndarray], window: int = 16, rate: float = 0.01) -> None:
        """One pass over token arrays, each ending with ``END``, laid end to end in parallel streams.

        Further calls go on from there. Many texts make more streams, as long as each stays long.
        """
        tokens = np.concatenate([[END], *texts]).astype(np.int64)
        count, size = len(tokens) - 1, self.hidden
        streams = min(max(count // 6000, 32), 256) if count >= 64 else 1
        length = -(-count // streams)
        # Streams overlap by a few tokens where they do not divide the texts evenly.
        places = np.linspace(0, count - length, streams).astype(np.int64)[:, None] + np.arange(length)
        given, wanted = tokens[places], tokens[places + 1]
        state = np.zeros((streams, size), np.float32)
        for start in range(0, length, window):
            slope = {name: np.zeros_like(value) for name, value in self.weights.items()}
            steps, states = [], []
            for at in range(start, min(start + window, length)):
                state, kept = self._step(given[:, at], state)
                steps.append(kept)
                states.append(state)
            _, back = self._output(np.concatenate(states), wanted[:, start:start + len(steps)].T.ravel(), slope)
            ahead, entered = np.zeros_like(state), []
            for (token, before, own, reset, keep, new), error in zip(reversed(steps), reversed(np.split(back, len(steps)))):
                error = error + ahead
                into_new = error * (1 - keep) * (1 - new * new)
                into_keep = error * (before - new) * keep * (1 - keep)
                into_reset = into_new * own[:, 2 * size:] * reset * (1 - reset)
                entered.append(np.hstack([into_reset, into_keep, into_new]))
                inner = np.hstack([into_reset, into_keep, into_new * reset])
                slope["state"] += before.T @ inner
                ahead = (error * keep + inner @ self.weights["state"].T) * (token != END)[:, None]
            # Add up the slopes of equal tokens, column by column.
            entered, token = np.concatenate(entered), given[:, start:start + len(steps)].T[::-1].ravel()
            for column, weights in enumerate(entered.T):
                slope["input"][:, column] = np.bincount(token, weights, len(slope["input"]))
            self.turn += 1
            for name, value in self.weights.items():  # Adam
                step = np.clip(slope[name] / streams, -1, 1)
                self.mean[name] += 0.1 * (step - self.mean[name])
                self.spread[name] += 0.001 * (step * step - self.spread[name])
                scale = np.sqrt(self.spread[name] / (1 - 0.999 ** self.turn)) + 1e-8
                value -= (rate * self.mean[name] / (1 - 0.9 ** self.turn) / scale).astype(np.float32)

    def score(self, texts: list[np.ndarray], window: int = 64) -> np.ndarray:
        """Base-10 log-probability of each whole token array."""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        total, state = np.zeros(len(texts)), np.zeros((len(texts), self.hidden), np.float32)
        last = np.zeros(len(texts), np.int64)
        for start in range(0, int(lengths.max(initial=0)), window):
            live = int((lengths > start).sum())
            block = np.full((live, window), -1, np.int64)
            for row in range(live):
                part = texts[order[row]][start:start + window]
                block[row, :len(part)] = part
            states, targets, owners = [], [], []
            for at in range(window):
                count = int((lengths[:live] > start + at).sum())
                if not count:
                    break
                state[:count], _ = self._step(last[:count], state[:count])
                last[:count] = block[:count, at]
                states.append(state[:count].copy())
                targets.append(block[:count, at])
                owners.append(np.arange(count))
            found, _ = self._output(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), found, len(texts))
        out = np.empty(len(texts))
        out[order] = total / np.log(10)
        return out
