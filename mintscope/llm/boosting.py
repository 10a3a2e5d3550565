"""Gradient boosted trees for small tables of features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 40
RATE = 0.3
BINS = 16
LEAST_ROWS = 20


@dataclass(frozen=True)
class Trees:
    """Trees of two levels: a first split, then one on each side. Each row of
    ``splits`` holds three features with their limits, each of ``leaves`` four
    values."""

    base: float
    splits: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        total = np.full(len(rows), self.base)
        for (f, a, g, b, h, c), leaves in zip(self.splits, self.leaves):
            right = rows[:, int(f)] > a
            deep = np.where(right, rows[:, int(h)] > c, rows[:, int(g)] > b)
            total += leaves[2 * right + deep]
        return 1 / (1 + np.exp(-total))


def _best(rows: np.ndarray, limits: list[np.ndarray], slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and limit that separate the remaining errors best."""
    gain, found = 0.0, (0, np.inf)
    for f, cuts in enumerate(limits):
        place = np.searchsorted(cuts, rows[:, f])
        g = np.cumsum(np.bincount(place, slope, len(cuts) + 1))
        w = np.cumsum(np.bincount(place, weight, len(cuts) + 1))
        n = np.cumsum(np.bincount(place, minlength=len(cuts) + 1))
        value = g ** 2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
        value[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = 0
        k = int(value[:-1].argmax()) if len(cuts) else 0
        if len(cuts) and value[k] > gain:
            gain, found = value[k], (f, float(cuts[k]))
    return found


def boost(rows: np.ndarray, wanted: np.ndarray) -> Trees:
    """Fit trees that tell rows with ``wanted`` from the others (logistic loss)."""
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1], method="lower")) for column in rows.T]
    share = np.clip(wanted.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    total, splits, leaves = np.full(len(rows), base), [], []
    for _ in range(ROUNDS):
        guess = 1 / (1 + np.exp(-total))
        slope, weight = wanted - guess, guess * (1 - guess)
        f, a = _best(rows, limits, slope, weight)
        right = rows[:, f] > a
        sides = [_best(rows[s], limits, slope[s], weight[s]) for s in (~right, right)]
        (g, b), (h, c) = sides
        leaf = 2 * right + np.where(right, rows[:, h] > c, rows[:, g] > b)
        values = RATE * np.bincount(leaf, slope, 4) / (np.bincount(leaf, weight, 4) + 1)
        total += values[leaf]
        splits.append((f, a, g, b, h, c))
        leaves.append(values)
    return Trees(base, np.array(splits), np.array(leaves))
