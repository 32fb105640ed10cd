"""Gradient-boosted decision trees for small, bounded training tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
#: Weight that pulls leaf values to 0.
SHRINKAGE = 1.0


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: a feature and a threshold per inner node, a value per leaf."""

    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    values: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        total = np.zeros(len(rows))
        here = np.arange(len(rows))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[here, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit log-loss by Newton steps, choosing splits among quantiles of each feature."""
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # cuts x features
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(rows.shape[1])], axis=1)
    inner, leaves = 2**depth - 1, 2**depth
    score, model = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for number in range(inner):
            own = np.flatnonzero(node == number)
            best, cut = _best_split(binned[own], slope[own], weight[own]) if len(own) else (0, BINS - 1)
            feature[number] = best
            threshold[number] = cuts[cut, best] if cut < BINS - 1 else np.inf
            node[own] = 2 * number + 1 + (binned[own, best] > cut)
        sums, weights = (np.bincount(node - inner, weights=x, minlength=leaves) for x in (slope, weight))
        value = rate * sums / (weights + SHRINKAGE)
        score += value[node - inner]
        model.append((feature, threshold, value))
    return BoostedTrees(*(np.array(part) for part in zip(*model, strict=True)))


def _best_split(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """(feature, bin) after which to cut; the last bin if no cut gains."""
    best, found = 1e-9, (0, BINS - 1)
    total, mass = slope.sum(), weight.sum()
    for feature in range(binned.shape[1]):
        left, left_mass = (np.cumsum(np.bincount(binned[:, feature], weights=x, minlength=BINS))[:-1] for x in (slope, weight))
        gain = (
            left**2 / (left_mass + SHRINKAGE)
            + (total - left) ** 2 / (mass - left_mass + SHRINKAGE)
            - total**2 / (mass + SHRINKAGE)
        )
        if gain.max() > best:
            best, found = gain.max(), (feature, int(gain.argmax()))
    return found
