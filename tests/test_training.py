import tempfile

import pytest
from pyspark.sql import functions as F

from foldsafe.operators import metrics as mx
from foldsafe.plans import training

from .conftest import duck, sf_dir


@pytest.fixture(scope="module")
def oof(spark):
    root = sf_dir("sf0.01")
    return training.binary_oof_training(spark, root, out_dir=tempfile.mkdtemp(prefix="oof-") + "/run").cache()


def test_every_row_scored_once(spark, oof):
    con = duck(sf_dir("sf0.01"))
    n_train, n_test = con.execute("SELECT (SELECT count(*) FROM usage_train), (SELECT count(*) FROM usage_test)").fetchone()
    counts = {r.split: r["count"] for r in oof.groupBy("split").count().collect()}
    assert counts["oof"] + counts["holdout"] == n_train and counts["test"] == n_test
    assert oof.groupBy("split", "id").count().filter("count > 1").count() == 0
    assert oof.filter(~F.col("score").between(0, 1) | F.col("score").isNull()).count() == 0
    folds = {(r.split, r.fold) for r in oof.select("split", "fold").distinct().collect()}
    assert folds == {("oof", f) for f in range(5)} | {("holdout", -2), ("test", -1)}


def test_pooled_oof_auc(spark, oof):
    labels = spark.read.parquet(f"{sf_dir('sf0.01')}/usage_train.parquet").select("id", F.col("addicted_label").alias("y"))
    auc = mx.roc_auc(oof.filter("split = 'oof'").join(labels, "id"), "y", "score").first()["auc"]
    assert auc > 0.75


def test_encodings_match_cross_fit_sql(spark):
    from foldsafe.plans import survey
    from foldsafe.sources.tables import USAGE_CATEGORICAL

    root = sf_dir("odd")
    design = training.binary_design(spark, root).filter("split <> 'test'")
    cols = [F.col(f"{c}__key_te").alias(f"{c}_te") for c in USAGE_CATEGORICAL]
    got = design.select("id", F.posexplode(F.arrays_zip(*cols)).alias("outer_fold", "z")).select(
        "outer_fold", "id", *[F.col(f"z.{c}_te") for c in USAGE_CATEGORICAL])
    want = {(r[0], r[1]): r[2:] for r in duck(root).execute(survey.CROSS_FIT_TARGET_ENCODE_SQL).fetchall()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        exp = want[(r.outer_fold, r.id)]
        for a, b in zip(r[2:], exp):
            assert a == pytest.approx(b, abs=1e-9)


def test_ablation_and_blocks(spark):
    root = sf_dir("sf0.01")
    res = training.binary_feature_ablation(spark, root, out_dir=tempfile.mkdtemp(prefix="abl-") + "/run").collect()
    assert {(r.variant, r.fold) for r in res} == {(v, f) for v in training.VARIANTS for f in [None, 0, 1, 2, 3, 4]}
    assert sum(r.best for r in res) == 1
    best = [r for r in res if r.best][0]
    assert best.fold is None and best.auc == max(r.auc for r in res if r.fold is None)
    assert all(0.5 <= r.auc <= 1 for r in res)
    blocks = {r.block: r for r in training.block_ablation(spark, root).collect()}
    assert set(blocks) == {"none", "time", "activity", "profile", "wellbeing"}
    assert blocks["none"].delta == 0
    for r in blocks.values():
        assert r.delta == pytest.approx(blocks["none"].auc - r.auc)


def test_long_encoder_keeps_null_as_value(spark):
    from foldsafe.operators.encoders import fold_local_encodings

    # Two folds, one inner fold each; NULL and "a" are separate values.
    rows = spark.createDataFrame(
        [(1, "train", 0, 0, 1, None), (2, "train", 0, 1, 0, None), (3, "train", 1, 0, 1, "a"), (4, "train", 1, 1, 0, None),
         (5, "test", -1, 0, None, None)],
        "id bigint, split string, fold int, _inner int, label int, c string")
    out = {r.id: r for r in fold_local_encodings(rows, ["c"], 2, kin=2, m=1.0).collect()}
    # Test row, outer fold 0: fitting rows are fold 1 (ids 3, 4); NULL seen once with label 0, prior 0.5.
    assert out[5].c_te[0] == pytest.approx((0 + 1 * 0.5) / (1 + 1))
    assert out[5].c_freq[0] == pytest.approx(0.5)
    # Row 4 (fold 1, inner 1), outer fold 0: it is a fitting row, so it leaves out its own inner
    # fold 1 of the fitting rows; only id 3 ("a") remains and NULL is unseen there.
    assert out[4].c_te[0] == pytest.approx((0 + 1 * 0.5) / (0 + 1))
