"""The grown blend against a plain version that counts with numpy."""

import json

import numpy as np
import pytest

from foldsafe.plans import blend_growth, scores

from .conftest import duck, sf_dir


def auc(y, score):
    values, place = np.unique(np.round(score, 12), return_inverse=True)
    pos, neg = (np.bincount(place, weights=y == label, minlength=len(values)) for label in (1, 0))
    return float(np.sum(pos * (np.cumsum(neg) - neg / 2)) / (pos.sum() * neg.sum()))


def average_rank(score):
    _, place, count = np.unique(score, return_inverse=True, return_counts=True)
    return (np.cumsum(count) - (count - 1) / 2)[place] / len(score)


def grown(root):
    models = ["gbdt_te", *blend_growth.NEWCOMERS]
    table = duck(root).execute(f"""
        SELECT m.fold, u.addicted_label AS y, {', '.join(f'pred_{m}' for m in models)}
        FROM ({scores.ASSEMBLE_META_FEATURES_SQL}) m JOIN usage_train u USING (id)
        WHERE split = 'oof' AND addicted_label IS NOT NULL AND {' AND '.join(f'pred_{m} IS NOT NULL AND NOT isnan(pred_{m})' for m in models)}""").df()
    y, fold = table.y.to_numpy(), table.fold.to_numpy()
    rank = {m: average_rank(table[f"pred_{m}"].to_numpy()) for m in models}
    members, out = [("gbdt_te", 1.0)], []

    def mix(parts):
        return sum(w * rank[m] for m, w in parts)

    def rises(new, old, f):
        return auc(y[fold == f], new[fold == f]) > auc(y[fold == f], old[fold == f])

    for model in models[1:]:
        old = mix(members)
        grid = [round(0.025 * i, 3) for i in range(1, 21)]
        added = [(1 - w) * old + w * rank[model] for w in grid]
        best = int(np.argmax([auc(y, s) for s in added]))
        gain = auc(y, added[best]) - auc(y, old)
        others = [int(np.argmax([auc(y[fold != f], s[fold != f]) for s in added])) for f in range(5)]
        action, replaced, weight = "refuse", None, grid[best]
        if gain >= 0.00015 and all(rises(added[best], old, f) and rises(added[others[f]], old, f) for f in range(5)):
            action, members = "add", [(m, (1 - grid[best]) * w) for m, w in members] + [(model, grid[best])]
        else:
            swaps = [[(model if i == j else m, w) for j, (m, w) in enumerate(members)] for i in range(len(members))]
            i = int(np.argmax([auc(y, mix(s)) for s in swaps]))
            swap_gain = auc(y, mix(swaps[i])) - auc(y, old)
            if swap_gain >= 0.00015 and all(rises(mix(swaps[i]), old, f) for f in range(5)):
                action, replaced, weight, gain, members = "replace", members[i][0], members[i][1], swap_gain, swaps[i]
        out.append((model, action, replaced, weight, gain, auc(y, mix(members))))
    return out, members


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blend_grows_as_a_plain_count_says(spark, scale, tmp_path):
    root = sf_dir(scale)
    wanted, members = grown(root)
    rows = blend_growth.grow_rank_blend(spark, root, out_dir=f"{tmp_path}/run").orderBy("step").collect()
    assert [tuple(row)[1:4] for row in rows] == [w[:3] for w in wanted]
    assert np.allclose([tuple(row)[4:] for row in rows], [w[3:] for w in wanted], atol=1e-10)
    spec = json.loads(spark.read.text(f"{tmp_path}/run/spec").first().value)
    assert spec["models"] == [m for m, _ in members] and np.allclose(spec["weights"], [w for _, w in members])


def test_blend_aucs_by_fold(spark):
    """Made-up ranks of two models."""
    rng = np.random.default_rng(7)
    ranks, y, fold = np.round(rng.random((300, 2)), 1), rng.integers(0, 2, 300), rng.integers(0, 5, 300)
    rows = spark.createDataFrame([(int(a), int(b), list(map(float, r))) for a, b, r in zip(y, fold, ranks)], "y int, fold int, ranks array<double>")
    for weights, found in zip(([1.0, 0.0], [0.25, 0.75]), blend_growth.blend_aucs(rows, [[1.0, 0.0], [0.25, 0.75]])):
        score = ranks @ np.array(weights)
        assert found["all", None] == pytest.approx(auc(y, score), abs=1e-12)
        for f in range(5):
            assert found["in", f] == pytest.approx(auc(y[fold == f], score[fold == f]), abs=1e-12)
            assert found["out", f] == pytest.approx(auc(y[fold != f], score[fold != f]), abs=1e-12)
