"""A small linear-chain conditional random field in numpy.

Items carry a fixed number of feature ids (0: unknown). Sequences are padded
to a common length, longest first, and all of them advance together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _pad(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    out = np.zeros((len(lengths), lengths.max(), features.shape[1]), np.int64)
    out[np.arange(lengths.max()) < lengths[:, None]] = features
    return out


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class ChainField:
    weights: np.ndarray  # feature x label
    moves: np.ndarray  # label x label; the last row starts a sequence

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int, n_labels: int, rounds: int = 300, ridge: float = 0.01) -> ChainField:
        """Maximise the regularised likelihood by gradient steps scaled per weight."""
        model = cls(np.zeros((n_features, n_labels)), np.zeros((n_labels + 1, n_labels)))
        x = _pad(features, lengths)
        y = _pad(labels[:, None], lengths)[:, :, 0]
        n, width = y.shape
        live = np.arange(width) < lengths[:, None]
        before = np.concatenate([np.full((n, 1), n_labels), y[:, :-1]], 1)
        squares = [np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)]
        for _ in range(rounds):
            emit = model.weights[x].sum(2)
            ahead, back = np.zeros((n, width, n_labels)), np.zeros((n, width, n_labels))
            ahead[:, 0] = emit[:, 0] + model.moves[-1]
            for t in range(1, width):
                ahead[:, t] = emit[:, t] + _logsum(ahead[:, t - 1, :, None] + model.moves[:-1], 1)
            for t in range(width - 2, -1, -1):
                step = _logsum(model.moves[:-1] + (emit[:, t + 1] + back[:, t + 1])[:, None], 2)
                back[:, t] = np.where(live[:, t + 1, None], step, 0)
            total = _logsum(ahead[np.arange(n), lengths - 1], 1)
            share = np.exp(ahead + back - total[:, None, None]) * live[:, :, None]
            up = [-ridge * model.weights, -ridge * model.moves]
            wanted = np.eye(n_labels)[y] * live[:, :, None] - share
            np.add.at(up[0], x, wanted[:, :, None])
            np.add.at(up[1], (before[live], y[live]), 1)
            up[1][-1] -= share[:, 0].sum(0)
            for t in range(1, width):
                pair = ahead[:, t - 1, :, None] + model.moves[:-1] + (emit[:, t] + back[:, t])[:, None] - total[:, None, None]
                up[1][:-1] -= (np.exp(pair) * live[:, t, None, None]).sum(0)
            up[0][0] = 0
            for w, g, s in zip((model.weights, model.moves), up, squares, strict=True):
                s += g * g
                w += 0.5 * g / np.sqrt(s)
        return model

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of all items (Viterbi), in the order given."""
        emit = self.weights[features].sum(1)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        at, left = starts[order], lengths[order]
        n_labels = self.moves.shape[1]
        came = np.zeros((len(emit), n_labels), np.int64)
        score = emit.copy()
        score[at] += self.moves[-1]
        for t in range(1, left[0] if len(left) else 0):
            here = at[: np.searchsorted(-left, -t)] + t
            path = score[here - 1][:, :, None] + self.moves[:-1]
            came[here] = path.argmax(1)
            score[here] += path.max(1)
        out = np.zeros(len(emit), np.int64)
        ends = at + left - 1
        out[ends] = score[ends].argmax(1)
        for t in range((left[0] if len(left) else 0) - 1, 0, -1):
            here = at[: np.searchsorted(-left, -t)] + t
            out[here - 1] = came[here, out[here]]
        return out
