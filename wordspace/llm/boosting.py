"""Small gradient-boosted trees and isotonic calibration, in NumPy.

For fitting on a bounded sample on the driver; the fitted model is a few
kilobytes and scores whole batches inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, RATE, BINS = 60, 3, 0.2, 32
#: Ridge on leaf values, and the least weight of a leaf.
RIDGE, LEAST = 1.0, 1.0


@dataclass
class Trees:
    """Complete binary trees: inner nodes in level order, then leaf values."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float
    margins: np.ndarray
    levels: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1, interpolated between the isotonic steps."""
        return np.interp(self.margin(x), self.margins, self.levels)


def _tree(binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray):
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(binned), np.int64)
    for at in range(inner):
        mine = node == at
        g, h = gradient[mine], hessian[mine]
        best = 0.0
        for f, cut in enumerate(cuts):
            if not len(cut) or not len(g):
                continue
            left_g = np.cumsum(np.bincount(binned[mine, f], g, len(cut) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[mine, f], h, len(cut) + 1))[:-1]
            right_g, right_h = g.sum() - left_g, h.sum() - left_h
            gain = left_g**2 / (left_h + RIDGE) + right_g**2 / (right_h + RIDGE) - g.sum() ** 2 / (h.sum() + RIDGE)
            gain[(left_h < LEAST) | (right_h < LEAST)] = 0
            if gain.max() > best + 1e-9:
                best, feature[at], threshold[at] = gain.max(), f, cut[gain.argmax()]
                right = binned[:, f] > gain.argmax()
        if best:
            node[mine] = 2 * at + 1 + right[mine]
        else:
            node[mine] = 2 * at + 1
    leaf = node - inner
    total_g, total_h = (np.bincount(leaf, v, 2**DEPTH) for v in (gradient, hessian))
    values = -RATE * total_g / (total_h + RIDGE)
    return feature, threshold, values, values[leaf]


def _isotonic(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing steps of the label's mean, by pooling neighbours that disagree.

    One label of each kind is added at either end, so that no probability is
    exactly 0 or 1 on a small sample.
    """
    order = np.argsort(margin, kind="stable")
    at = np.concatenate([margin[order][:1], margin[order], margin[order][-1:]])
    pools: list[list[float]] = []
    for x, y in zip(at, np.concatenate([[0.5], label[order], [0.5]])):
        pools.append([y, 1, x, x])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            y2, n2, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + y2, pools[-1][1] + n2, pools[-1][2], last]
    ends = [(p[i], p[0] / p[1]) for p in pools for i in (2, 3)]
    return np.array([e[0] for e in ends]), np.array([e[1] for e in ends])


def fit(x: np.ndarray, label: np.ndarray) -> Trees:
    """Boosted trees with logistic loss; every fifth row is kept for calibration.

    Without rows, or with one label only, the model gives that label's share,
    or one half.
    """
    rows = np.arange(len(x))
    calibration = rows % 5 == 4
    train, y = x[~calibration], label[~calibration].astype(float)
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(label)) < 2 or len(np.unique(y)) < 2:
        none = np.zeros((0, 1))
        return Trees(none, none, none, base, np.array([base]), np.array([share]))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in train.T]
    cuts = [np.unique(np.append(cut, c.min())) if c.max() > c.min() else cut[:0] for cut, c in zip(cuts, train.T)]
    binned = np.stack([np.searchsorted(cut, c) for cut, c in zip(cuts, train.T)], 1)
    margin, grown = np.full(len(train), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        feature, threshold, leaf, step = _tree(binned, cuts, p - y, p * (1 - p))
        margin += step
        grown.append((feature, threshold, leaf))
    model = Trees(*(np.stack(v) for v in zip(*grown)), base, np.zeros(1), np.zeros(1))
    held = calibration if calibration.any() else ~calibration
    model.margins, model.levels = _isotonic(model.margin(x[held]), label[held].astype(float))
    return model
