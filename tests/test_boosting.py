import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsafe.operators import boosting as bt


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label depends on ``a`` and the sign of ``b``; ``c`` is noise and partly missing."""
    rng = np.random.default_rng(1)
    a, b, c = rng.random(4000), rng.normal(size=4000), rng.random(4000)
    data = [(i, float(x), float(y), None if z < 0.1 else float(z), 3 * float(x) + (2.0 if y > 0 else 0.0)) for i, (x, y, z) in enumerate(zip(a, b, c))]
    return spark.createDataFrame(data, "id long, a double, b double, c double, label double").withColumn("_early_stop", F.col("id") % 10 == 0).cache()


def _predicted(rows, model):
    return np.array([r.p for r in rows.select("id", model.prediction().alias("p")).orderBy("id").collect()])


def test_fits_share_their_passes_and_stay_apart(spark, rows):
    """Fits that grow together take as many jobs as the longest of them and equal fits that grow alone."""
    fits = [(0, ["a", "b", "c"], bt.Growth(8, 3, 0.3, 0.8)), (0, ["b"], bt.Growth(4, 2, 0.3)), (1, ["a", "c"], bt.Growth(8, 3, 0.3))]
    frames, tracker = [rows, rows.filter("id % 3 > 0")], spark.sparkContext.statusTracker()

    def run(name, *args):
        spark.sparkContext.setJobGroup(name, name)
        return bt.fit_together(*args, ["id"]), len(tracker.getJobIdsForGroup(name))

    together, jobs = run("together", frames, fits)
    alone = [run(f"alone-{i}", [frames[n]], [(0, inputs, growth)]) for i, (n, inputs, growth) in enumerate(fits)]
    for shared, (single, _) in zip(together, alone):
        np.testing.assert_allclose(_predicted(rows, shared), _predicted(rows, single[0]), atol=1e-9)
    assert jobs < sum(n for _, n in alone)


def test_trees_learn_and_noise_counts_least(rows):
    growth = bt.Growth(40, 4, 0.2, 0.8, tolerance=1e-4)
    model, = bt.fit_together([rows], [(0, ["a", "b", "c"], growth)], ["id"])
    label = np.array([r.label for r in rows.select("id", "label").orderBy("id").collect()])
    assert np.sqrt(np.mean((_predicted(rows, model) - label) ** 2)) < 0.15 * label.std()
    assert model.importances().argmin() == 2 and model.importances().sum() == pytest.approx(1)


def test_empty_and_constant_frames(rows):
    binary = bt.Growth(5, 3, binary=True)
    none, same = bt.fit_together([rows.filter("id < 0"), rows.withColumn("label", F.lit(1.0))], [(0, ["a", "b"], binary), (1, ["a", "b"], binary)], ["id"])
    assert set(_predicted(rows, none)) == {0.5} and _predicted(rows, same).min() > 0.8


def test_fits_of_a_frame_share_its_blocks(rows):
    growth, edges = bt.Growth(2, 2), {c: np.array([0.0]) for c in "abc"}
    models = {fit: bt.Trees(["a", "b", "c"], list(edges.values()), growth) for fit in range(5)}
    blocks = bt._blocks(rows, edges, models, ["id"], 1).collect()
    assert sum(len(label) for _, label, *_ in blocks) == rows.count()
    assert all(set(margins) == set(models) for *_, margins in blocks)
