"""A character-level sequence tagger in numpy: a bidirectional LSTM below a linear-chain CRF."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Lstm:
    """One direction. Arrays are (time, batch, features); gates are input, forget, output, cell."""

    def __init__(self, rng: np.random.Generator, inputs: int, size: int):
        self.size = size
        self.w = (rng.normal(size=(inputs + size, 4 * size)) / np.sqrt(inputs + size)).astype(np.float32)
        self.b = np.zeros(4 * size, np.float32)
        self.b[size : 2 * size] = 1

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        n = self.size
        h = c = np.zeros((x.shape[1], n), np.float32)
        drive = x @ self.w[: x.shape[2]] + self.b
        out, steps = np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            z = drive[t] + h @ self.w[x.shape[2] :]
            gates, cell = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, old = h, c
            c = gates[:, n : 2 * n] * old + gates[:, :n] * cell
            bent = np.tanh(c)
            h = out[t] = gates[:, 2 * n :] * bent
            if keep:
                steps.append((before, old, gates, cell, bent))
        self.steps, self.x = steps, x if keep else None
        return out

    def backward(self, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, inputs = self.size, self.x.shape[2]
        dz = np.empty((*grad.shape[:2], 4 * n), np.float32)
        dh = dc = np.zeros(grad.shape[1:], np.float32)
        dw = np.zeros_like(self.w)
        for t in reversed(range(len(grad))):
            before, old, gates, cell, bent = self.steps[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - bent**2)
            dz[t] = np.concatenate([dc * cell * i * (1 - i), dc * old * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - cell**2)], 1)
            dw[inputs:] += before.T @ dz[t]
            dh, dc = dz[t] @ self.w[inputs:].T, dc * f
        dw[:inputs] = np.tensordot(self.x, dz, ([0, 1], [0, 1]))
        return dz @ self.w[:inputs].T, dw, dz.sum((0, 1))


class Tagger:
    """Tags every symbol of equally long sequences. Arrays of symbols and tags are (batch, time)."""

    def __init__(self, symbols: int, tags: int, embed: int = 12, size: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(size=(symbols, embed)).astype(np.float32) * 0.3
        self.ahead, self.back = Lstm(rng, embed, size), Lstm(rng, embed, size)
        self.out = rng.normal(size=(2 * size, tags)).astype(np.float32) * 0.1
        self.bias, self.moves = np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.out, self.bias, self.moves]

    def _scores(self, symbols: np.ndarray, keep: bool = False) -> np.ndarray:
        x = self.embedding[symbols.T]
        self.hidden = np.concatenate([self.ahead.forward(x, keep), self.back.forward(x[::-1], keep)[::-1]], 2)
        return self.hidden @ self.out + self.bias

    def _gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood per sequence and its gradients."""
        scores, tags = self._scores(symbols, keep=True), tags.T
        steps, batch, _ = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _lse(ahead[t - 1][:, :, None] + self.moves, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _lse(self.moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _lse(ahead[-1], 1)
        ds = np.exp(ahead + back - total[:, None])
        t, b = np.arange(steps)[:, None], np.arange(batch)
        gold = scores[t, b, tags].sum(0) + self.moves[tags[:-1], tags[1:]].sum(0)
        ds[t, b, tags] -= 1
        pairs = np.exp(ahead[:-1, :, :, None] + self.moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        dmoves = pairs.sum((0, 1))
        np.subtract.at(dmoves, (tags[:-1], tags[1:]), 1)
        ds /= batch
        dh, n = ds @ self.out.T, self.ahead.size
        dx1, dw1, db1 = self.ahead.backward(dh[:, :, :n])
        dx2, dw2, db2 = self.back.backward(dh[::-1, :, n:])
        dembed = np.zeros_like(self.embedding)
        np.add.at(dembed, symbols.T, dx1 + dx2[::-1])
        dout = np.tensordot(self.hidden, ds, ([0, 1], [0, 1]))
        return float((total - gold).mean()), [dembed, dw1, db1, dw2, db2, dout, ds.sum((0, 1)), dmoves / batch]

    def fit(self, symbols: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.01) -> float:
        """Train with Adam; returns the last epoch's mean loss per sequence."""
        rng, loss = np.random.default_rng(1), 0.0
        first = [np.zeros_like(p) for p in self._parameters()]
        second = [np.zeros_like(p) for p in self._parameters()]
        step = 0
        for _ in range(epochs):
            order, losses = rng.permutation(len(symbols)), []
            for at in range(0, len(order), batch):
                pick = order[at : at + batch]
                value, gradients = self._gradients(symbols[pick], tags[pick])
                losses.append(value)
                step += 1
                scale = min(1.0, 5 / (1e-9 + np.sqrt(sum(float((g**2).sum()) for g in gradients))))
                for p, g, m, v in zip(self._parameters(), gradients, first, second):
                    m += 0.1 * (scale * g - m)
                    v += 0.01 * ((scale * g) ** 2 - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            loss = float(np.mean(losses)) if losses else 0.0
        self.ahead.steps = self.back.steps = self.ahead.x = self.back.x = self.hidden = None
        return loss

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The likeliest tags of each sequence (Viterbi)."""
        scores = self._scores(symbols)
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.moves
            came[t] = ways.argmax(1)
            best = scores[t] + ways.max(1)
        tags = np.empty(scores.shape[:2], np.int8)
        tags[-1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(came[t], tags[t][:, None].astype(np.int64), 1)[:, 0]
        self.hidden = None
        return tags.T
