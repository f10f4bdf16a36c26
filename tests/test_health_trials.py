import pytest
from pyspark.sql import functions as F

from foldsafe.plans import health_trials as trials
from foldsafe.sources.tables import HEALTH_CLASSES

from .conftest import duck, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pseudo_labels(spark, scale, tmp_path):
    root = sf_dir(scale)
    rows = {row.fold: row for row in trials.pseudo_label_trial(spark, root, out_dir=f"{tmp_path}/run").collect()}
    n_train, n_test = duck(root).execute("SELECT (SELECT count(*) FROM health_train), (SELECT count(*) FROM health_test)").fetchone()
    assert sorted(rows) == [-1, 0, 1, 2, 3, 4] and rows[-1].valid_rows == n_train
    for name in ("base_score", "augmented_score", "gain"):
        assert rows[-1][name] == pytest.approx(sum(rows[f][name] for f in range(5)) / 5)
    assert all(row.gain == pytest.approx(row.augmented_score - row.base_score) for row in rows.values())
    assert scale != "sf0.01" or rows[-1].base_score > 0.5 and rows[-1].pseudo_rows > 0
    labels = spark.read.parquet(f"{tmp_path}/run/labels")
    assert labels.count() == n_test and labels.filter(~F.col("health_condition").isin(HEALTH_CLASSES)).count() == 0


def test_inputs_come_from_the_fitted_rows(spark):
    """A classifier scores rows with values that it never saw, and its categories are those of its own rows."""
    rows = trials.balanced_weights(trials.trial_rows(spark, sf_dir("odd"), "health_train"))
    model = trials.fit_classifier(rows)
    strange = rows.limit(5).withColumn("diet_type", F.lit("never seen")).withColumn("bmi", F.lit(None).cast("double"))
    assert "never seen" not in {label for labels in model.stages[0].labelsArray for label in labels}
    assert all(sum(row.proba) == pytest.approx(1) for row in trials.class_probabilities(model, strange).collect())


def test_shift_correction(spark, tmp_path):
    root = sf_dir("sf0.01")
    rows = {row.variant: row for row in trials.shift_correction_trial(spark, root, out_dir=f"{tmp_path}/run").collect()}
    total, largest = duck(root).execute("SELECT sum(n), max(n) FROM (SELECT count(*) AS n FROM health_train GROUP BY health_condition)").fetchone()
    assert set(rows) == {"standard", "weighted", "drop_shifted"} and {row.rows for row in rows.values()} == {total}
    assert rows["standard"].accuracy > largest / total
    weights = spark.read.parquet(f"{tmp_path}/run/weights")
    assert weights.count() == total and weights.agg(F.avg("weight")).first()[0] == pytest.approx(1)
    report = spark.read.json(f"{tmp_path}/run/report").first()
    assert len(report.dropped) == 4 and 0.4 < report.auc < 1
