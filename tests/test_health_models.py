import tempfile

import pytest
from pyspark.sql import functions as F

from foldsafe.plans import health_models as hm

from .conftest import duck, sf_dir


@pytest.mark.parametrize("job", ["forest", "network"])
def test_multiclass_oof(spark, job):
    root = sf_dir("sf0.01")
    out_dir = tempfile.mkdtemp(prefix="mc-") + "/run"
    if job == "forest":
        out = hm.multiclass_oof_training(spark, root, out_dir=out_dir, num_trees=20)
    else:
        out = hm.neural_oof_training(spark, root, out_dir=out_dir)
    rows = out.collect()
    con = duck(root)
    n_train, n_test = con.execute("SELECT (SELECT count(*) FROM health_train), (SELECT count(*) FROM health_test)").fetchone()
    assert sum(r.split == "oof" for r in rows) == n_train and sum(r.split == "test" for r in rows) == n_test
    for r in rows:
        assert len(r.proba) == 3 and all(0 <= p <= 1 for p in r.proba) and abs(sum(r.proba) - 1) < 1e-6
        assert (r.split == "oof" and 0 <= r.fold <= 4) or (r.split == "test" and r.fold == -1)
    labels = dict(con.execute("SELECT id, health_condition FROM health_train").fetchall())
    classes = ["at-risk", "fit", "unhealthy"]
    recall = {}
    for c in classes:
        mine = [r for r in rows if r.split == "oof" and labels[r.id] == c]
        recall[c] = sum(classes[max(range(3), key=lambda j: r.proba[j])] == c for r in mine) / len(mine)
    assert sum(recall.values()) / 3 > 0.5


def test_adversarial_and_weights(spark):
    root = sf_dir("sf0.01")
    res = {r.feature: r for r in hm.adversarial_validation(spark, root).collect()}
    assert 0.5 <= res["__auc__"].importance <= 1
    ranks = sorted(r.rank for f, r in res.items() if f != "__auc__")
    assert ranks == list(range(1, len(ranks) + 1))
    w = hm.density_ratio_weights(spark, root)
    n_train = duck(root).execute("SELECT count(*) FROM health_train").fetchone()[0]
    assert w.count() == n_train
    least, most, mean = w.agg(F.min("weight"), F.max("weight"), F.avg("weight")).first()
    assert mean == pytest.approx(1) and 0 < least and most / least <= hm.WEIGHT_CLIP[1] / hm.WEIGHT_CLIP[0] + 1e-9


def test_held_out_rows_change_no_network_input(spark):
    """Held-out rows of fold 0, changed here, leave the inputs of all other rows as they are."""
    design = hm.health_design(spark, sf_dir("odd")).checkpoint()
    held = F.col("fold") == 0
    changed = design.withColumns({"bmi": F.when(held, F.col("bmi") * 100).otherwise(F.col("bmi")),
                                  "diet_type": F.when(held, "never seen").otherwise(F.col("diet_type"))})
    inputs = [{(r.split, r.id): r.inputs for r in hm.network_inputs(d, 0).filter("fold <> 0").collect()} for d in (design, changed)]
    assert inputs[0] == inputs[1]
    assert any(row[-1] > 0 for row in inputs[0].values())


def test_category_codes_tell_values_apart(spark):
    rows = hm.health_rows(spark, sf_dir("odd"))
    assert rows.select("gender_code", "gender").distinct().groupBy("gender_code").count().filter("count > 1").count() == 0
