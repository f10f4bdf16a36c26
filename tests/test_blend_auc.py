"""Pairs of many blends against a plain count, and the room their scores take on the way."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foldsafe.operators import blend_auc


def test_pairs_of_blends_by_place(spark, monkeypatch):
    """Made-up scores with many ties, some of them outside 0 to 1, in blocks of a few rows."""
    rng = np.random.default_rng(3)
    scores, y, place = np.round(rng.normal(0.5, 0.4, (400, 2)), 1), rng.integers(0, 2, 400), rng.integers(0, 3, 400)
    rows = spark.createDataFrame([(int(a), int(b), *map(float, s)) for a, b, s in zip(y, place, scores)], "y int, place int, a double, b double")
    blends = [(1.0, 0.0), (0.5, 0.5), (-1.0, 0.25)]
    pairs, positives, negatives = blend_auc.blend_pairs(rows, [F.col("a"), F.col("b")], F.col("y") == 1, blends, F.col("place"), 3)
    for number, (a, b) in enumerate(blends):
        score = a * scores[:, 0] + b * scores[:, 1]
        for p in range(3):
            assert positives[number, p] == ((y == 1) & (place == p)).sum() and negatives[number, p] == ((y == 0) & (place == p)).sum()
            for q in range(3):
                high, low = score[(y == 1) & (place == p)][:, None], score[(y == 0) & (place == q)]
                assert pairs[number, p, q] == (high > low).sum() + (high == low).sum() / 2


def test_scores_travel_in_less_than_their_own_size():
    scores = np.sort(np.random.default_rng(5).random(blend_auc.BLOCK_ROWS))
    packed = blend_auc._packed(scores)
    assert (blend_auc._unpacked(packed) == scores).all()
    assert len(pa.compress(packed, "lz4_raw", asbytes=True)) < 0.75 * scores.nbytes
