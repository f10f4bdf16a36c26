import numpy as np
import pytest

from foldsafe.plans import imputation
from foldsafe.plans.survey import _training_folds
from foldsafe.sources.tables import USAGE_NUMERIC, load

from .conftest import sf_dir


@pytest.mark.parametrize("scale", ["odd"])
def test_matches_numpy_least_squares(spark, scale):
    root = sf_dir(scale)
    got = {r.id: r for r in imputation.impute_by_model(spark, root).collect()}
    raw = load(spark, root, "usage_train", nan_as_null=True).select("id", *USAGE_NUMERIC).join(_training_folds(spark, root), "id").toPandas()
    assert len(got) == len(raw)
    for c in USAGE_NUMERIC:
        others = [o for o in USAGE_NUMERIC if o != c]
        design = np.column_stack([np.ones(len(raw))] + [raw[o].fillna(0.0).to_numpy() for o in others] +
                                 [raw[o].isna().astype(float).to_numpy() for o in others])
        for f in range(5):
            fit = (raw["fold"] != f) & raw[c].notna()
            a = design[fit.to_numpy()].T @ design[fit.to_numpy()]
            a += imputation.RIDGE * max(np.trace(a), 1.0) * np.eye(a.shape[0])
            beta = np.linalg.solve(a, design[fit.to_numpy()].T @ raw.loc[fit, c].to_numpy())
            lo, hi = raw.loc[fit, c].min(), raw.loc[fit, c].max()
            for i in np.where(((raw["fold"] == f) & raw[c].isna()).to_numpy())[0]:
                want = min(max(float(design[i] @ beta), lo), hi)
                assert getattr(got[int(raw["id"].iloc[i])], c) == pytest.approx(want, rel=1e-6, abs=1e-6)
    for r in got.values():
        assert all(getattr(r, c) is not None for c in USAGE_NUMERIC)
