"""Gradient-boosted decision trees for yes-or-no questions on rows of numbers, each of which may stand for many equal ones."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Nodes in level order: the feature and limit of each split, and a value for each leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        for _ in range(len(self.value).bit_length() - 1):
            at = 2 * at + 1 + (rows[np.arange(len(rows)), self.feature[at]] > self.limit[at])
        return at - len(self.feature)


def grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, times: np.ndarray, depth: int) -> Tree:
    """A tree whose splits lower the loss most, given its first and second derivatives, summed over a row's ``times``."""
    feature, limit = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    node = np.zeros(len(rows), np.int64)
    for i in range(2**depth - 1):
        own = np.flatnonzero(node == i)
        best = 1e-6
        for f in range(rows.shape[1]) if times[own].sum() > 10 else []:
            order = own[np.argsort(rows[own, f], kind="stable")]
            value, g, h = rows[order, f], np.cumsum(slope[order]), np.cumsum(curve[order])
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
            gain[np.append(value[1:] == value[:-1], True)] = 0
            at = int(gain.argmax())
            if gain[at] > best:
                best, feature[i], limit[i] = gain[at], f, (value[at] + value[at + 1]) / 2
        node[own] = 2 * i + 1 + (rows[own, feature[i]] > limit[i])
    leaf = node - len(feature)
    total = [np.bincount(leaf, x, 2**depth) for x in (slope, curve)]
    return Tree(feature, limit, -total[0] / (total[1] + 1))


def boost(rows: np.ndarray, truth: np.ndarray, times: np.ndarray | None = None, trees: int = 40, depth: int = 3, rate: float = 0.3) -> list[Tree]:
    """Trees whose summed values give the log odds of ``truth``; each row counts ``times``, or once."""
    times = np.ones(len(rows)) if times is None else times
    score, out = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        tree = grow(rows, times * (chance - truth), times * chance * (1 - chance), times, depth)
        out.append(tree._replace(value=tree.value * rate))
        score += out[-1].value[tree.leaves(rows)]
    return out


def chances(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum((t.value[t.leaves(rows)] for t in trees), np.zeros(len(rows)))))
