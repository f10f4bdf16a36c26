"""Exact ROC AUC of many weighted blends of the same scores.

A row yields one score per blend, so a shuffle of single scores would be hundreds of times as large as the table.
Here a task scores a block of rows for each blend in turn and passes on sorted runs of scores, packed into
bytes. Runs of one blend and one range of scores meet in one group, which counts the pairs of positive and
negative rows in order; pairs across ranges follow from the ranges' totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 17
# Scores lie mostly from 0 to 1; others fall in the first or last range, which affects speed only.
RANGES = 64


def _packed(values: np.ndarray) -> bytes:
    """Sorted doubles as steps between their bit patterns, equal bytes side by side: most leading bytes are 0 and compress well."""
    steps = np.diff(values.view(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return steps.cumsum(dtype=np.uint64).view(np.float64)


def _pairs(score: np.ndarray, label: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Twice the pairs ``[positive's place, negative's place]`` in order, ties half, and rows ``[label, place]``.

    ``label`` is twice the place, plus 1 for a positive row."""
    order = np.argsort(score)
    score, label = score[order], label[order]
    last = np.flatnonzero(np.append(score[1:] != score[:-1], True))
    up_to = np.stack([np.cumsum(label == value)[last] for value in range(2 * places)]).astype(float)
    before = np.hstack([np.zeros((2 * places, 1)), up_to[:, :-1]])
    twice = (up_to - before)[1::2] @ (up_to + before)[::2].T
    return twice, up_to[:, -1].reshape(places, 2).T[::-1]


def blend_pairs(rows: DataFrame, scores: Sequence[Column], positive: Column, blends: Sequence[Sequence[float]], place: Column | None = None,
                places: int = 1, digits: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per blend: pairs ``[blend, place, place]`` of a positive and a negative row with the positive one higher (ties
    half), and the positive and negative rows ``[blend, place]``.

    ``place`` numbers disjoint parts of the rows from 0. Blends are weighted sums of ``scores``, from left to
    right, rounded to ``digits`` if given.
    """
    weights = [[float(w) for w in blend] for blend in blends]
    label = (F.lit(0) if place is None else place) * 2 + positive.cast("int")
    table = rows.select(label.cast("int").alias("label"), *[s.cast("double").alias(f"score_{i}") for i, s in enumerate(scores)])
    edges = np.arange(1, RANGES) / RANGES

    def runs(label: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for number, blend in enumerate(weights):
            score = blend[0] * columns[0]
            for w, column in zip(blend[1:], columns[1:]):
                score = score + w * column
            score = (score if digits is None else np.round(score, digits)) + 0.0  # -0.0 and 0.0 are one value
            order = np.argsort(score)
            ordered, labels = score[order], label[order]
            cuts = [0, *np.searchsorted(ordered, edges), len(ordered)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([number] * len(parts), pa.int32()), pa.array([i for i, _, _ in parts], pa.int32()),
                pa.array([_packed(ordered[a:b]) for _, a, b in parts], pa.binary()),
                pa.array([labels[a:b].tobytes() for _, a, b in parts], pa.binary())], ["blend", "range", "scores", "labels"])

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            count += batch.num_rows
            if count >= BLOCK_ROWS:
                label, *columns = map(np.concatenate, zip(*waiting))
                yield from runs(label.astype(np.uint8), columns)
                waiting, count = [], 0
        if count:
            label, *columns = map(np.concatenate, zip(*waiting))
            yield from runs(label.astype(np.uint8), columns)

    def count_range(group: pa.Table) -> pa.Table:
        score = np.concatenate([_unpacked(x.as_py()) for x in group["scores"]])
        label = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in group["labels"]])
        twice, counts = _pairs(score, label, places)
        return pa.table({"blend": group["blend"][:1], "range": group["range"][:1],
                         "counts": pa.array([[*twice.ravel(), *counts.ravel()]], pa.list_(pa.float64()))})

    # Scoring is the work here, so all cores share the rows however few bytes they take.
    spread = table.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)
    packed = spread.mapInArrow(score_blocks, "blend int, range int, scores binary, labels binary")
    found = packed.groupBy("blend", "range").applyInArrow(count_range, "blend int, range int, counts array<double>").collect()  # at most RANGES rows a blend
    counts = np.zeros((len(weights), RANGES, places * (places + 2)))
    for row in found:
        counts[row["blend"], row["range"]] = row["counts"]
    twice = counts[..., :places**2].reshape(len(weights), RANGES, places, places)
    positives, negatives = counts[..., places**2:-places], counts[..., -places:]
    below = negatives.cumsum(1) - negatives
    pairs = twice.sum(1) / 2 + np.einsum("brp,brq->bpq", positives, below)
    return pairs, positives.sum(1), negatives.sum(1)
