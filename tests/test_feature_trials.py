"""Anomaly scores, shuffled blocks and the placebo trial."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsafe.operators.isolation import anomaly_score, grow_forest, mean_path_length
from foldsafe.plans import feature_trials
from foldsafe.sources.tables import USAGE_NUMERIC

from .conftest import duck, sf_dir


def test_mean_path_length():
    assert [mean_path_length(n) for n in (0, 1, 2, 3)] == pytest.approx([0, 0, 1, 5 / 3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extreme_respondents_stand_out(spark, scale):
    """Made-up respondents whose every answer is ten times the highest one."""
    root = sf_dir(scale)
    scores = feature_trials.anomaly_scores(spark, root).toPandas()
    con = duck(root)
    assert len(scores) == sum(con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in ("usage_train", "usage_test"))
    assert scores.anomaly_score.between(0, 1).all()
    highest = con.execute(f"SELECT {', '.join(f'10.0 * max({c}) FILTER (NOT isnan({c}))' for c in USAGE_NUMERIC)} FROM usage_train").fetchone()
    train = spark.read.parquet(f"{root}/usage_train.parquet")
    planted = spark.createDataFrame([highest], ", ".join(f"{c} double" for c in USAGE_NUMERIC))
    found = planted.select(anomaly_score(grow_forest(train, USAGE_NUMERIC))).first()[0]
    assert (scores.anomaly_score < found).mean() >= 0.99


def test_missing_and_equal_answers(spark):
    """Made-up rows: NULL and NaN are the same, a constant table has one score, and an empty one can be scored."""
    rows = spark.createDataFrame([(i, float(i % 7), None if i % 5 else float("nan")) for i in range(70)], "id long, a double, b double")
    forest = grow_forest(rows, ["a", "b"], trees=5)
    scored = rows.select("a", anomaly_score(forest).alias("s")).groupBy("a").agg(F.count_distinct("s").alias("n")).collect()
    assert {row.n for row in scored} == {1}
    empty = grow_forest(rows.limit(0), ["a", "b"], trees=5)
    assert rows.select(anomaly_score(empty).alias("s")).filter("s between 0 and 1").count() == 70
    assert rows.limit(0).select(anomaly_score(forest)).collect() == []


def test_shuffle_keeps_the_values_of_each_group(spark):
    """Made-up rows."""
    rows = spark.createDataFrame([(i, i % 3, float(i)) for i in range(600)], "id long, fold int, x double")
    dealt = feature_trials.shuffled_within(rows, "fold", "id", "x", "y").toPandas()
    assert len(dealt) == 600
    for _, group in dealt.groupby("fold"):
        assert sorted(group.x) == sorted(group.y)
        assert abs(np.corrcoef(group.x, group.y)[0, 1]) < 0.3 and (group.x == group.y).mean() < 0.1


def test_placebo_trial(spark, tmp_path):
    rows = feature_trials.placebo_feature_trial(spark, sf_dir("sf0.01"), out_dir=f"{tmp_path}/run").collect()
    assert [row.block for row in rows] == ["interactions", "unsupervised"] and len({row.base_auc for row in rows}) == 1
    for row in rows:
        assert row.gain == pytest.approx(row.candidate_auc - row.base_auc) and row.placebo_gain == pytest.approx(row.candidate_auc - row.placebo_auc)
        assert row.promoted == (row.gain >= 0.00015 and row.placebo_gain >= 0.0001 and row.folds_up == 5)
        assert row.base_auc > 0.7 and abs(row.placebo_auc - row.base_auc) < 0.02
