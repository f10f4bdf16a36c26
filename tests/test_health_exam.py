import math
from statistics import NormalDist

import pandas as pd
import pytest

from foldsafe.operators.encoders import normal_quantile_py
from foldsafe.plans import exam, health

from .conftest import assert_same_rows, sf_dir

HEALTH = [
    ("class_priors", ["health_condition"]),
    ("stratified_kfold", ["id"]),
    ("stratified_split", ["id"]),
    ("health_interaction_features", ["split", "id"]),
    ("multiclass_target_encode", ["id"]),
    ("shared_vocabulary_codes", ["feature", "value"]),
    ("quantile_bins", ["split", "id"]),
    ("mask_uncommon", ["split", "id"]),
    ("class_weights", ["id"]),
    ("neural_input_features", ["split", "id"]),
    ("distribution_shift", ["feature"]),
]
EXAM = [
    ("exam_structured_features", ["id"]),
    ("kfold_assign", ["id"]),
    ("kfold_by_id_order", ["id"]),
    ("sigma_clip", ["id"]),
    ("target_association", ["feature", "value"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,key", [(health, n, k) for n, k in HEALTH] + [(exam, n, k) for n, k in EXAM])
def test_matches_sql(spark, module, name, key, scale):
    root = sf_dir(scale)
    df = getattr(module, name)(spark, root)
    assert_same_rows(df, getattr(module, name.upper() + "_SQL"), root, key)


def test_feature_roles(spark):
    rows = {r.column_name: (r.role, r.signal) for r in health.feature_roles(spark, sf_dir("sf0.01")).collect()}
    assert rows["id"] == ("id", False)
    assert rows["health_condition"] == ("target", False)
    assert rows["bmi"] == ("numeric", True)
    # fewer than eight features match the default prefixes, so every feature is signal
    assert rows["diet_type"] == ("categorical", True)


def test_normal_quantile_accuracy():
    for u in [1e-7, 0.001, 0.02, 0.1, 0.3, 0.5, 0.77, 0.97, 0.999, 1 - 1e-7]:
        assert abs(normal_quantile_py(u) - NormalDist().inv_cdf(u)) < 1e-8 * max(1, abs(NormalDist().inv_cdf(u)))


def test_quantile_transform_brute_force(spark):
    root = sf_dir("odd")
    got = exam.quantile_transform(spark, root).toPandas().set_index("id")
    df = pd.read_parquet(f"{root}/exam_train.parquet")
    df["fold"] = df["id"] % 5
    for c in exam.CLIP_COLS:
        for rec in df.sample(200, random_state=1).itertuples():
            x = getattr(rec, c)
            other = df.loc[df["fold"] != rec.fold, c].dropna()
            u = ((other < x).sum() + 0.5 * (other == x).sum()) / len(other)
            u = min(max(u, 1e-7), 1 - 1e-7)
            assert math.isclose(got.loc[rec.id, f"{c}_u"], u, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(got.loc[rec.id, f"{c}_g"], NormalDist().inv_cdf(u), rel_tol=1e-7, abs_tol=1e-7)
