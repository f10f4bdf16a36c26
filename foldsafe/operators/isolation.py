"""Isolation forest: a row that few random cuts set apart from a sample of ordinary rows is unusual.

A forest is grown on a bounded sample, so it has the same size whatever the table holds. Every row of any
table is then scored on its own, in Arrow batches and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import stable_hash

TREES = 100
SAMPLE_ROWS = 256  # rows that one tree is grown on
LARGEST = 1e300  # infinite values count as this large, so that cuts between two values stay finite


@dataclass
class IsolationForest:
    """Complete binary trees, level by level: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    features: list[str]
    fills: list[float]  # what stands for a missing value, by feature
    cut_feature: np.ndarray  # (tree, inner node)
    cut_value: np.ndarray
    path_length: np.ndarray  # (tree, node of the lowest level)
    usual_length: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores in (0, 1) of the rows of a matrix without missing values."""
        rows, total = np.arange(len(values)), np.zeros(len(values))
        inner = self.cut_feature.shape[1]
        for feature, value, length in zip(self.cut_feature, self.cut_value, self.path_length):
            node = np.zeros(len(values), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (values[rows, feature[node]] >= value[node])
            total += length[node - inner]
        return 2.0 ** (-total / len(self.cut_feature) / self.usual_length)


def mean_path_length(rows: int) -> float:
    """Mean number of cuts that single out one of ``rows`` rows (unsuccessful search in a binary tree)."""
    if rows < 2:
        return 0.0
    return 2.0 * float(np.sum(1.0 / np.arange(1, rows))) - 2.0 * (rows - 1) / rows


def _grow(values: np.ndarray, levels: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inner = 2**levels - 1
    feature, cut, length = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
    waiting = [(0, 0, values)]
    while waiting:
        node, level, part = waiting.pop()
        varied = np.flatnonzero(part.min(axis=0) < part.max(axis=0)) if len(part) > 1 else []
        if level == levels or not len(varied):
            # No cut below this node: every row goes left, down to the lowest level.
            bottom = (node + 1) * 2 ** (levels - level) - 1
            length[bottom - inner] = level + mean_path_length(len(part))
            continue
        chosen = rng.choice(varied)
        low, high = part[:, chosen].min(), part[:, chosen].max()
        feature[node], cut[node] = chosen, high - (high - low) * rng.random()  # above the lowest, at most the highest
        right = part[:, chosen] >= cut[node]
        waiting += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
    return feature, cut, length


def grow_forest(rows: DataFrame, features: Sequence[str], key: str = "id", trees: int = TREES,
                sample_rows: int = SAMPLE_ROWS, seed: int = 42) -> IsolationForest:
    """Grow a forest on the numeric ``features`` of ``rows``.

    Only a sample of ``trees * sample_rows`` rows, picked by a hash of ``key``, reaches the driver (25,600
    rows by default). NULL and NaN count as the column's median over all rows, or as 0 if it has no value.
    """
    known = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in features]
    table = rows.select(key, *known)
    medians = table.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in features]).first()
    fills = [0.0 if medians[c] is None else float(medians[c]) for c in features]
    picked = table.orderBy(stable_hash(seed, key), key, *features).limit(trees * sample_rows).drop(key)
    pool = _matrix(picked.toPandas(), fills)
    rng = np.random.default_rng(seed)
    size = min(sample_rows, len(pool))
    levels = max(1, int(np.ceil(np.log2(max(size, 2)))))
    grown = [_grow(pool[rng.choice(len(pool), size, replace=False)], levels, rng) for _ in range(trees)]
    return IsolationForest(list(features), fills, *map(np.array, zip(*grown)), usual_length=max(mean_path_length(size), 1.0))


def _matrix(frame: pd.DataFrame, fills: list[float]) -> np.ndarray:
    values = frame.to_numpy(dtype=np.float64)
    return np.clip(np.where(np.isnan(values), fills, values), -LARGEST, LARGEST)


def anomaly_score(forest: IsolationForest) -> Column:
    """How unusual a row with the forest's features is, from 0 to 1; equal features get equal scores."""

    @F.pandas_udf("double")
    def score(frame: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(_matrix(frame, forest.fills)))

    return score(F.struct(*[F.col(c).cast("double").alias(c) for c in forest.features]))
