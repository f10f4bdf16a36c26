import tempfile

from foldsafe.plans import regression

from .conftest import duck, sf_dir


def test_screen_promotes_three_and_beats_mean(spark):
    root = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="screen-") + "/run"
    rows = regression.regression_screen_and_promote(spark, root, out_dir=out).collect()
    assert len(rows) == 3 and sum(r.winner for r in rows) == 1
    win = [r for r in rows if r.winner][0]
    assert win.mean_rmse == min(r.mean_rmse for r in rows)
    baseline = duck(root).execute("SELECT stddev_pop(exam_score) FROM exam_train").fetchone()[0]
    assert win.mean_rmse < baseline
    assert all(r.trial in range(regression.N_TRIALS) for r in rows)
