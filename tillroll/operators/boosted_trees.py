"""Gradient-boosted regression trees on the rows of one task, and their predictions as array operations."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel


@dataclass(frozen=True)
class Trees:
    """A start value and trees of equal size; the children of node i are nodes 2i+1 (<= bound) and 2i+2."""

    start: float
    feature: np.ndarray  # (tree, node); -1 at a leaf
    bound: np.ndarray
    value: np.ndarray  # what a leaf adds
    importance: np.ndarray  # each feature's share of the reduction in squared error
    rows: int  # rows learnt from

    def predict(self, x: np.ndarray) -> np.ndarray:
        tree, row = np.arange(len(self.feature))[None], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(self.feature.shape[1].bit_length() - 1):
            feature = self.feature[tree, node]
            right = x[row, feature] > self.bound[tree, node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)
        return self.start + self.value[tree, node].sum(axis=1)


def _bounds(values: np.ndarray, bins: int) -> np.ndarray:
    """Where a feature may be split: between its distinct values, or ``bins`` parts of them with about as many rows each."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, bins), method="nearest"))
    return (distinct[:-1] + distinct[1:]) / 2


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, least: int, bins: int) -> Trees:
    """Squared loss; each tree is grown level by level from sums over binned features.

    least: rows that each leaf needs.
    """
    n, features = x.shape
    bounds = [_bounds(x[:, f], bins) for f in range(features)]
    width = max((len(b) for b in bounds), default=0) + 1
    binned = np.column_stack([np.searchsorted(b, x[:, f]) for f, b in enumerate(bounds)]) + np.arange(features) * width
    nodes = 2 ** (depth + 1) - 1
    feature, bound, value = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    gains, start = np.zeros(features), float(y.mean()) if n else 0.0
    rest = y - start
    for tree in range(trees):
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            live = np.flatnonzero(node >= first)
            if len(live) == 0:
                break
            keys = (binned[live] + ((node[live] - first) * features * width)[:, None]).ravel()
            shape = (many, features, width)
            count = np.bincount(keys, minlength=many * features * width).reshape(shape).cumsum(axis=2)
            total = np.bincount(keys, np.repeat(rest[live], features), many * features * width).reshape(shape).cumsum(axis=2)
            left, right = count[:, :, :-1], count[:, :, -1:] - count[:, :, :-1]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = total[:, :, :-1] ** 2 / left + (total[:, :, -1:] - total[:, :, :-1]) ** 2 / right - total[:, :, -1:] ** 2 / count[:, :, -1:]
            gain = np.where((left >= least) & (right >= least), gain, 0.0).reshape(many, -1)
            if gain.shape[1] == 0:
                break
            best = gain.argmax(axis=1)
            won = gain[np.arange(many), best]
            split = np.flatnonzero(won > 1e-12 * max(1.0, float(rest @ rest)))
            chosen, place = np.divmod(best[split], width - 1)
            feature[tree, first + split] = chosen
            bound[tree, first + split] = [bounds[f][p] for f, p in zip(chosen.tolist(), place.tolist(), strict=True)]
            np.add.at(gains, chosen, won[split])
            own = feature[tree, node[live]]
            inner = live[own >= 0]
            node[inner] = 2 * node[inner] + 1 + (x[inner, own[own >= 0]] > bound[tree, node[inner]])
        sums, counts = np.bincount(node, rest, nodes), np.bincount(node, minlength=nodes)
        value[tree] = rate * sums / np.maximum(counts, 1)
        rest = rest - value[tree, node]
    return Trees(start, feature, bound, value, gains / (gains.sum() or 1.0), n)


def from_mllib(model: GBTRegressionModel, depth: int, rows: int) -> Trees:
    """The same trees as MLlib's model."""
    nodes = 2 ** (depth + 1) - 1
    feature, bound, value = np.full((model.getNumTrees, nodes), -1), np.zeros((model.getNumTrees, nodes)), np.zeros((model.getNumTrees, nodes))
    for k, (tree, weight) in enumerate(zip(model.trees, model.treeWeights, strict=True)):
        path = [0]  # the node at each depth
        for line in tree.toDebugString.splitlines()[1:]:
            if found := re.match(r" *(If|Else) \(feature (\d+) (?:<=|>) ([^)]+)\)", line):
                level = len(line) - len(line.lstrip()) - 2
                node = path[level]
                feature[k, node], bound[k, node] = int(found[2]), float(found[3])
                path[level + 1 :] = [2 * node + (1 if found[1] == "If" else 2)]
            elif found := re.match(r" *Predict: (.+)", line):
                value[k, path[-1]] = weight * float(found[1])
    return Trees(0.0, feature, bound, value, model.featureImportances.toArray(), rows)
