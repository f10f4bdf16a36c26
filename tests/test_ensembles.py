import pytest
from pyspark.sql import functions as F

from foldsafe.plans import ensembles
from foldsafe.plans.scores import ASSEMBLE_META_FEATURES_SQL, USAGE_COMPONENTS

from .conftest import duck, sf_dir

METHODS = {"rank_average", "logit_average", "constrained_blend", "logistic_stack", "product_stack"}


def auc(pairs):
    positive, negative = ([s for s, y in pairs if y == label] for label in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (len(positive) * len(negative))


def test_averages_by_hand_and_learned_methods(spark, tmp_path):
    root = sf_dir("sf0.01")
    got = {row.method: row for row in ensembles.compare_ensemble_methods(spark, root, out_dir=f"{tmp_path}/run").collect()}
    columns = ", ".join(f"pred_{m}" for m in USAGE_COMPONENTS)
    rows = duck(root).execute(f"SELECT split, addicted_label, {columns} FROM ({ASSEMBLE_META_FEATURES_SQL}) JOIN usage_train USING (id) WHERE split <> 'test'").fetchall()
    rows = [row for row in rows if all(x is not None and x == x for x in row[2:])]
    assert set(got) == METHODS
    for split in ("oof", "holdout"):
        mine = [row for row in rows if row[0] == split]
        ranks = [{x: (sum(y < x for y in column) + (column.count(x) + 1) / 2) for x in set(column)} for column in map(list, zip(*[row[2:] for row in mine]))]
        mean = [(round(sum(rank[x] for rank, x in zip(ranks, row[2:])), 6), row[1]) for row in mine]
        assert got["rank_average"][f"{split}_auc"] == pytest.approx(auc(mean), abs=1e-6)
        assert {row[f"{split}_rows"] for row in got.values()} == {len(mine)}
    best = max(auc([(row[2 + i], row[1]) for row in rows if row[0] == "holdout"]) for i in range(len(USAGE_COMPONENTS)))
    assert all(row.gain == pytest.approx(row.holdout_auc - best, abs=1e-9) and row.gain > -0.05 for row in got.values())
    scores = spark.read.parquet(f"{tmp_path}/run/scores").filter(F.col("method").isin(list(METHODS)))
    assert scores.count() == 5 * len(rows)


def test_holdout_labels_feed_no_fit(spark, tmp_path, monkeypatch):
    """Labels of holdout rows turned around change no score; trees are left out to save time."""
    learned = ensembles.learned_methods
    monkeypatch.setattr(ensembles, "learned_methods", lambda models: {"logistic_stack": learned(models)["logistic_stack"]})
    root, results = sf_dir("odd"), []
    spark.read.parquet(f"{root}/model_scores.parquet").write.parquet(f"{tmp_path}/model_scores.parquet")
    train = spark.read.parquet(f"{root}/usage_train.parquet")
    holdout = spark.read.parquet(f"{root}/model_scores.parquet").filter("split = 'holdout'").select("id").distinct().withColumn("held", F.lit(True))
    turned = train.join(holdout, "id", "left").withColumn("addicted_label", F.when(F.col("held"), 1 - F.col("addicted_label")).otherwise(F.col("addicted_label")))
    turned.select(*train.columns).write.parquet(f"{tmp_path}/usage_train.parquet")
    for number, folder in enumerate((root, str(tmp_path))):
        ensembles.compare_ensemble_methods(spark, folder, out_dir=f"{tmp_path}/run-{number}").collect()
        scores = spark.read.parquet(f"{tmp_path}/run-{number}/scores").filter("method = 'logistic_stack'")
        results.append({(row.split, row.id): round(row.score, 9) for row in scores.collect()})
    assert results[0] and results[0] == results[1]
