"""ROC AUC by buckets against all pairs, and encoders that look fitted values up. All rows are made up for the tests."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from foldsafe.operators import encoders
from foldsafe.operators.metrics import correlations, roc_auc
from foldsafe.operators.ordering import unit_bucket


def all_pairs_auc(rows):
    """As Spark sorts scores: NaN is the largest and equals itself."""
    place = lambda s: (1, 0.0) if math.isnan(s) else (0, s)
    pairs = [(place(a), place(b)) for a, y in rows for b, z in rows if y == 1 and z == 0]
    return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) if pairs else None


@pytest.mark.parametrize("bucket", [None, unit_bucket])
def test_auc_counts_all_pairs(spark, bucket):
    dice = random.Random(5)
    groups = {
        "spread": [(dice.random(), dice.randint(0, 1)) for _ in range(80)],
        "tied": [(dice.choice([0.25, 0.5, 0.50001]), dice.randint(0, 1)) for _ in range(60)],
        "odd": [(dice.choice([-3.5, 0.0, 1.0, 7.25, 1e300, 0.99999]), dice.randint(0, 1)) for _ in range(60)],
        "one class": [(0.1, 1), (0.2, 1)],
    }
    if bucket:
        groups["not a number"] = [(0.1, 1), (math.nan, 0), (math.nan, 1), (0.9, 0), (5.0, 1)]
    df = spark.createDataFrame([(name, s, y) for name, rows in groups.items() for s, y in rows], "name string, s double, y int")
    found = {row["name"]: row for row in roc_auc(df, "y", "s", ["name"], bucket and bucket("s")).collect()}
    for name, rows in groups.items():
        assert found[name].rows == len(rows) and found[name].positives == sum(y for _, y in rows)
        assert found[name].auc == pytest.approx(all_pairs_auc(rows), abs=1e-12), name


@pytest.mark.parametrize("limit", [encoders.LOOKUP_BYTES, 0])
def test_encoders_agree_whichever_way_values_are_looked_up(spark, monkeypatch, limit):
    monkeypatch.setattr(encoders, "LOOKUP_BYTES", limit)
    fit = spark.createDataFrame([("a", 0.0, 1), ("a", -0.0, 0), (None, 2.5, 1), ("b", None, 1)], "c string, x double, y int")
    apply = spark.createDataFrame([(1, "a", 0.0), (2, None, None), (3, "new", 9.0)], "id int, c string, x double")
    shares = {row.id: (row.c_freq, row.x_freq) for row in encoders.frequency_encode(fit, apply, ["c", "x"]).collect()}
    assert shares == {1: (0.5, 0.5), 2: (0.25, 0.25), 3: (0.0, 0.0)}
    means = {row.id: (row.c_te, row.x_te) for row in encoders.target_encode(fit, apply, ["c", "x"], "y", m=0).collect()}
    assert means == {1: (0.5, 0.5), 2: (1.0, 1.0), 3: (None, None)}


def test_cross_fitted_encodings_leave_out_the_own_inner_fold(spark):
    rows = [(i, i % 2, (i // 2) % 2, "ab"[i % 3 % 2], (i * 7) % 5 % 2) for i in range(24)] + [(90, None, None, "a", None), (91, None, None, "new", None)]
    df = spark.createDataFrame(rows, "id int, fold int, part int, c string, y int")
    found = encoders.cross_fit_encode(df, ["c"], ["y"], "fold", 2, inner_col="part", kin=2, m=3.0)
    assert not [c for c in found.columns if c.startswith("_")]
    for row in found.select("*", F.size("c_te").alias("size")).collect():
        assert row.size == 2
        for f in range(2):
            outer = [r for r in rows if r[1] is not None and r[1] != f]
            prior = sum(r[4] for r in outer) / len(outer)
            own = row.fold is not None and row.fold != f
            mine = [r[4] for r in outer if r[3] == row.c and not (own and r[2] == row.part)]
            assert row.c_te[f] == pytest.approx((sum(mine) + 3 * prior) / (len(mine) + 3)), (row.id, f)


def test_correlations_rank_any_score_without_a_pass_for_edges(spark):
    pairs = [(0.1, 5.0), (0.2, -3.0), (0.2, 0.5), (0.9, 0.4), (1.7, 7.0), (-2.0, 7.0), (0.50001, 0.50001), (0.50002, 0.50002)]
    got = correlations(spark.createDataFrame(pairs, "a double, b double"), "a", "b")
    assert "percentile_approx" not in got._jdf.queryExecution().optimizedPlan().toString()
    a, b = ([sum(y < x for y in xs) + (xs.count(x) + 1) / 2 for x in xs] for xs in map(list, zip(*pairs)))
    assert got.first().spearman == pytest.approx(statistics.correlation(a, b))
