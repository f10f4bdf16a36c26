"""Gradient-boosted trees for many fits at once.

Out-of-fold training and ablations fit the same learner to many overlapping tables. Here all of them grow
together: inputs are cut into a few bins once, and one Spark job a level counts rows and sums residuals per fit,
node, input and bin. Only these sums, whose size does not depend on the number of rows, reach the driver, which
picks the splits. Residuals are rounded to whole steps, so the sums are exact and do not depend on partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 2**15, so that the sums of a block are exact.
BLOCK_ROWS = 1 << 15
# A residual is a whole number of steps; a row adds ROW to its bin, so that one sum holds count and residuals.
STEPS, ROW = 2.0**20, 2.0**37
QUANTILES = 255
# The cut of a node that is not split: no bin lies above it.
NO_CUT = 255


@dataclass(frozen=True)
class Growth:
    """How trees grow. ``binary`` takes labels 0 and 1 and log loss instead of squared error. With ``tolerance``,
    growth ends once the loss of rows marked ``_early_stop`` falls by less than that share."""

    trees: int
    depth: int = 5
    step: float = 0.1
    row_share: float = 1.0
    bins: int = 32
    binary: bool = False
    tolerance: float | None = None
    seed: int = 42


@dataclass
class Trees:
    """Fitted trees. A tree is a list of levels ``(input, cut)``, one entry a node, and the values of its leaves."""

    inputs: list[str]
    edges: list[np.ndarray]
    growth: Growth
    trees: list[tuple[list, np.ndarray]] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)

    def prediction(self) -> Column:
        """Predicted value, or probability of label 1, of rows that hold the inputs."""
        edges, trees, binary = self.edges, self.trees, self.growth.binary

        def predict(*values: pd.Series) -> pd.Series:
            bins = _binned([v.to_numpy(dtype=float) for v in values], edges)
            total, rows = np.zeros(bins.shape[1]), np.arange(bins.shape[1])
            for levels, leaves in trees:
                total += leaves[_node(bins, rows, levels)]
            return pd.Series(1 / (1 + np.exp(-2 * total)) if binary else total)

        return F.pandas_udf(predict, "double")(*self.inputs)

    def importances(self) -> np.ndarray:
        """Share of each input in the gain of all splits; every tree counts the same."""
        total = sum((g / g.sum() for g in self.gains if g.sum() > 0), np.zeros(len(self.inputs)))
        return total / total.sum() if total.sum() > 0 else total


def _binned(columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """One row of bin numbers per input; missing values lie above all others."""
    return np.stack([np.searchsorted(e, x).astype(np.uint8) for x, e in zip(columns, edges)])


def _node(bins: np.ndarray, rows: np.ndarray, levels: list) -> np.ndarray:
    node, flat = np.zeros(len(rows), np.int64), bins.ravel()
    for feature, cut in levels:
        above = flat.take((feature * bins.shape[1]).take(node) + rows) > cut.take(node)
        node += node
        node += above
    return node


def _merged(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Quantiles ``[input, share]`` of parts whose own quantiles ``[part, input, share]`` stand for ``[part, input]`` rows."""
    out = np.empty(points.shape[1:])
    for i in range(points.shape[1]):
        values, weight = points[:, i].ravel(), np.repeat(weights[:, i], QUANTILES)
        order = np.argsort(values)
        below = weight[order].cumsum()
        out[i] = values[order][np.searchsorted(below, np.arange(QUANTILES) / QUANTILES * below[-1], side="right").clip(0, len(values) - 1)]
    return out


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantiles of every input over a partition, the number of known values, and the largest label."""
    points, weights, peak = [], [], 0.0
    for batch in batches:
        if batch.num_rows:
            label, *values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            ordered = np.sort(np.stack(values))  # missing values come last
            known = (~np.isnan(ordered)).sum(1)
            points.append(np.take_along_axis(ordered, np.arange(QUANTILES) * known[:, None] // QUANTILES, 1))
            weights.append(known)
            peak = max(peak, float(np.abs(label).max()))
    if points:
        merged, weight = _merged(np.array(points), np.array(weights)), np.sum(weights, 0).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array([merged.tobytes()], pa.binary()), pa.array([weight.tobytes()], pa.binary()), pa.array([peak])],
                                         ["points", "weights", "peak"])


def _edges(frame: DataFrame, inputs: Sequence[str], bins: int) -> tuple[dict[str, np.ndarray], float]:
    """Upper edges of each input's bins, from quantiles of all rows, and the largest absolute label."""
    parts = frame.select(F.col("label").cast("double"), *inputs).mapInArrow(_summaries, "points binary, weights binary, peak double").collect()
    if not parts:
        return {c: np.zeros(0) for c in inputs}, 1.0
    quantiles = _merged(np.array([np.frombuffer(p.points).reshape(len(inputs), -1) for p in parts]), np.array([np.frombuffer(p.weights) for p in parts]))
    edges = {}
    for name, values in zip(inputs, quantiles):
        distinct = np.unique(values[~np.isnan(values)])
        edges[name] = distinct if len(distinct) < bins else np.unique(values[np.linspace(0, QUANTILES - 1, bins + 1).astype(int)[1:-1]])
    return edges, max(p.peak for p in parts) or 1.0


def _blocks(frame: DataFrame, edges: dict[str, np.ndarray], fits: dict[int, Trees], key: Sequence[str], partitions: int):
    """Binned rows in blocks ``(bins, label, draw, held, margins)`` with a margin per fit; ``draw`` decides which trees see a row.

    All fits of a frame share its blocks, so a pass moves their bins and labels once."""
    growth = next(iter(fits.values())).growth
    binary, cuts, names = growth.binary, list(edges.values()), list(edges)
    held = F.coalesce(F.col("_early_stop"), F.lit(False)) if growth.tolerance is not None else F.lit(False)
    rows = frame.select(F.col("label").cast("double"), F.xxhash64(*key).alias("draw"), held.cast("double").alias("held"), *names)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                label, draw, held, *values = [c.to_numpy(zero_copy_only=False) for c in batch.slice(start, BLOCK_ROWS).columns]
                arrays = (_binned(values, cuts), 2 * label - 1 if binary else label, draw.astype(np.uint32), held.astype(bool))
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["bins", "label", "draw", "held"])

    numbers = list(fits)

    def unpack(row):
        label = np.frombuffer(row.label)
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(label))
        yield bins, label, np.frombuffer(row.draw, np.uint32), np.frombuffer(row.held, bool), dict.fromkeys(numbers, np.zeros(len(label)))

    packed = rows.coalesce(partitions).mapInArrow(pack, "bins binary, label binary, draw binary, held binary")
    return packed.rdd.flatMap(unpack)


def _drawn(draw: np.ndarray, salt: int, share: float) -> np.ndarray:
    x = (draw ^ np.uint32(salt * 0x9E3779B1 % 2**32)) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return (x ^ (x >> np.uint32(16))) < share * 2.0**32


def _residual(growth: Growth, label: np.ndarray, margin: np.ndarray, first: bool) -> np.ndarray:
    if first:
        return label
    return 4 * label / (1 + np.exp(2 * label * margin)) if growth.binary else 2 * (label - margin)


def _loss(growth: Growth, label: np.ndarray, margin: np.ndarray) -> float:
    return float((2 * np.logaddexp(0, -2 * label * margin) if growth.binary else (label - margin) ** 2).sum())


def _histograms(bins: np.ndarray, rows: np.ndarray, node: np.ndarray, weight: np.ndarray, nodes: int, width: int) -> np.ndarray:
    """Sums of the weights ``[input, node, bin]``. Two inputs are counted together, which takes half the passes over the rows."""
    sums, place = np.empty((len(bins), nodes, width)), node * width**2
    for i in range(0, len(bins) - 1, 2):
        pair = bins[i].astype(np.uint16) * np.uint16(width) + bins[i + 1]
        both = np.bincount(place + pair.take(rows), weight, nodes * width**2).reshape(nodes, width, width)
        sums[i], sums[i + 1] = both.sum(2), both.sum(1)
    if len(bins) % 2:
        sums[-1] = np.bincount(node * width + bins[-1].take(rows), weight, nodes * width).reshape(nodes, width)
    return sums


def _level_sums(blocks: Iterable[tuple], number_of_tree: int, growing: dict) -> Iterator[tuple]:
    """Per fit: counts and residual sums ``[2, input, node, bin]`` of the smaller child of every node, and the held rows' loss."""
    sums = {}
    for bins, label, draw, held, margins in blocks:
        drawn = {}
        for fit in margins.keys() & growing.keys():
            growth, places, levels, smaller, unit = growing[fit]
            chosen, margin = bins[places], margins[fit]
            sample = growth.seed, growth.row_share
            if sample not in drawn:
                drawn[sample] = np.flatnonzero(~held & _drawn(draw, growth.seed + number_of_tree, growth.row_share))
            rows = drawn[sample]
            node = _node(chosen, rows, levels)
            if levels:
                kept = np.flatnonzero(smaller.take(node))
                rows, node = rows.take(kept), node.take(kept) >> 1
            weight = ROW + np.rint(_residual(growth, label.take(rows), margin.take(rows), number_of_tree == 0) / unit)
            both = _histograms(chosen, rows, node, weight, 1 << max(len(levels) - 1, 0), growth.bins)
            count = np.rint(both / ROW)
            found = np.stack([count, both - count * ROW])
            loss = np.array([held.sum(), 0.0 if levels else _loss(growth, label[held], margin[held])])
            sums[fit] = (sums[fit][0] + found, sums[fit][1] + loss) if fit in sums else (found, loss)
    yield from sums.items()


def _grown(blocks: Iterable[tuple], last: dict) -> Iterator[tuple]:
    """Blocks with the last tree of every fit that still grows added to its margin."""
    for bins, label, draw, held, margins in blocks:
        rows = np.arange(len(label))
        margins = {fit: margins[fit] + leaves[_node(bins[places], rows, levels)]
                   for fit, (places, levels, leaves) in last.items() if fit in margins}
        if margins:
            yield bins, label, draw, held, margins


def _split(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best ``(input, cut, gain)`` of every node, and count and residual sum ``[2, child]`` of its children."""
    below = sums.cumsum(-1)
    (n, s), (all_n, all_s) = below, below[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n > 0) & (n < all_n), s**2 / n + (all_s - s) ** 2 / (all_n - n) - all_s**2 / all_n, 0.0)
    by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    nodes, best = np.arange(len(by_node)), by_node.argmax(1)
    feature, cut = np.divmod(best, gain.shape[2])
    # Less than one squared step a row is rounding, not gain.
    splits = by_node[nodes, best] > np.maximum(all_n[0, :, 0], 1)
    feature, cut = np.where(splits, feature, 0), np.where(splits, cut, NO_CUT)
    total = below[:, 0, :, -1]
    left = np.where(splits, below[:, feature, nodes, np.minimum(cut, gain.shape[2] - 1)], total)
    return feature, cut, np.where(splits, by_node[nodes, best], 0.0), np.stack([left, total - left], -1).reshape(2, -1)


def fit_together(frames: Sequence[DataFrame], fits: Sequence[tuple[int, Sequence[str], Growth]], key: Sequence[str]) -> list[Trees]:
    """Fit one ensemble per ``(frame number, inputs, growth)``. Frames hold ``label``, all inputs as doubles, ``key``
    columns that tell rows apart and, for growths with a tolerance, ``_early_stop``. Fits of one frame share
    its bins, so they agree in ``bins``, ``binary`` and in having a tolerance."""
    context = frames[0].sparkSession.sparkContext
    used = [list(dict.fromkeys(c for number, inputs, _ in fits if number == n for c in inputs)) for n in range(len(frames))]
    bins = {number: growth.bins for number, _, growth in fits}
    with ThreadPoolExecutor(max_workers=8) as pool:
        edges = list(pool.map(lambda n: _edges(frames[n], used[n], bins[n]), range(len(frames))))
    growths = [growth for _, _, growth in fits]
    models = [Trees(list(inputs), [edges[n][0][c] for c in inputs], growth) for n, inputs, growth in fits]
    units = [4.0 * (1.0 if growth.binary else edges[n][1]) / STEPS for n, _, growth in fits]
    places = [[used[n].index(c) for c in inputs] for n, inputs, _ in fits]
    partitions = -(-2 * context.defaultParallelism // len(frames))
    blocks = context.union([
        _blocks(frame, edges[n][0], {i: models[i] for i, fit in enumerate(fits) if fit[0] == n}, key, partitions)
        for n, frame in enumerate(frames)]).persist(StorageLevel.MEMORY_AND_DISK)
    active, least, kept, before = set(range(len(fits))), {}, {}, None
    for tree in range(max(g.trees for g in growths) + 1):
        levels = {fit: [] for fit in active}
        smaller, sums, children, gains = {}, {}, {}, {fit: np.zeros(len(models[fit].inputs)) for fit in active}
        for depth in range(max(growths[fit].depth for fit in active)):
            growing = {fit: (growths[fit], places[fit], levels[fit], smaller.get(fit), units[fit]) for fit in active if depth < growths[fit].depth}
            found = {}
            for fit, part in blocks.mapPartitions(lambda part, growing=growing: _level_sums(part, tree, growing)).collect():
                found[fit] = [a + b for a, b in zip(found[fit], part)] if fit in found else part
            if depth == 0:
                active &= set(found)  # a fit without rows has no trees
                if before:
                    before.unpersist()
            for fit, (measured, (held, loss)) in found.items():
                if depth == 0 and tree and _done(growths[fit], tree, loss / held if held else None, fit, least, kept):
                    active.discard(fit)
                    continue
                if depth:
                    other, left = sums[fit] - measured, smaller[fit][::2][:, None]
                    measured = np.stack([np.where(left, measured, other), np.where(left, other, measured)], 3).reshape(
                        2, len(models[fit].inputs), -1, growths[fit].bins)
                feature, cut, gain, children[fit] = _split(measured)
                np.add.at(gains[fit], feature, gain)
                levels[fit].append((feature, cut))
                sums[fit], (left, right) = measured, children[fit][0].reshape(-1, 2).T
                smaller[fit] = np.stack([left <= right, left > right], -1).ravel()
            if not active:
                break
        if not active:
            break
        last = {}
        for fit in active:
            count, total = children[fit]
            step = growths[fit].step if tree else 1.0
            models[fit].trees.append((levels[fit], step * units[fit] * total / np.maximum(count, 1)))
            last[fit] = places[fit], *models[fit].trees[-1]
            models[fit].gains.append(gains[fit])
        before, blocks = blocks, blocks.mapPartitions(lambda part, last=last: _grown(part, last)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.unpersist()
    for fit, model in enumerate(models):
        model.trees, model.gains = model.trees[:kept.get(fit, 0)], model.gains[:kept.get(fit, 0)]
    return models


def _done(growth: Growth, trees: int, loss: float | None, fit: int, least: dict, kept: dict) -> bool:
    """Whether a fit ends with the trees it has; notes how many of them are worth keeping."""
    if growth.tolerance is None or loss is None or fit not in least:
        least[fit], kept[fit] = loss, trees
    elif least[fit] - loss < growth.tolerance * max(loss, 0.01):
        return True
    else:
        least[fit], kept[fit] = loss, trees
    return trees == growth.trees
