"""The two-aim tuning of the goal forecast."""

import pytest

from foldsafe.plans import goal_tuning

from .conftest import duck, sf_dir


def test_trials_are_scored_and_the_unbeaten_kept(spark, tmp_path):
    root = sf_dir("sf0.01")
    rows = goal_tuning.tune_goal_forecast(spark, root, out_dir=f"{tmp_path}/run").collect()
    assert sorted(row.trial for row in rows) == list(range(20))
    for row in rows:
        beaten = any(o.rmse <= row.rmse and o.weighted_f1 >= row.weighted_f1 and (o.rmse < row.rmse or o.weighted_f1 > row.weighted_f1) for o in rows)
        assert row.pareto != beaten
    stored = spark.read.option("header", True).csv(f"{tmp_path}/run/forecast")
    assert stored.count() == duck(root).execute("SELECT count(*) FROM team_seasons WHERE year = 2026").fetchone()[0]
    assert spark.read.json(f"{tmp_path}/run/trials").filter("numTrees BETWEEN 20 AND 60").count() == 20


def test_equal_trials_do_not_exclude_each_other(spark):
    """Made-up forecasts: trials 0 and 1 are the same, trial 2 errs more."""
    rows = [(trial, f"s{team}", "north", 2010, "group", float(team), float(team) + (trial == 2)) for trial in range(3) for team in range(4)]
    judged = goal_tuning.judge_trials(spark.createDataFrame(
        rows, "trial int, season_id string, confederation_name string, year int, truth string, total_goals double, pred_goals double"))
    found = {row.trial: (row.rmse, row.pareto) for row in judged.collect()}
    assert found[0] == found[1] == (0.0, True) and found[2] == (pytest.approx(1.0), False)
