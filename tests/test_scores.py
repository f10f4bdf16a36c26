import pytest

from foldsafe.plans import scores

from .conftest import assert_same_rows, sf_dir

CASES = [
    ("verify_oof_reproduction", ["task", "model", "seed"]),
    ("assemble_meta_features", ["split", "id"]),
    ("rank_normalize", ["model", "seed", "split", "id"]),
    ("grouped_roc_auc", ["model", "seed", "fold"]),
    ("oof_fold_summary", ["model", "seed"]),
    ("top_trials_leaderboard", ["position"]),
    ("pareto_front", ["model"]),
    ("secondary_metrics", ["kind", "bin"]),
    ("prediction_correlation", ["model_a", "model_b"]),
    ("health_confusion_matrix", ["model", "true_class", "pred_class"]),
    ("health_decision_scores", ["model", "fold"]),
    ("multiclass_log_loss", ["model"]),
    ("average_predictions", ["task", "model", "split", "id"]),
    ("pseudo_label_rows", ["source", "id"]),
    ("weighted_blend", ["split", "id"]),
    ("logit_blend", ["split", "id"]),
    ("search_blend_grid", ["w_gbdt_te", "w_mlp_real"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, name, key, scale):
    root = sf_dir(scale)
    df = getattr(scores, name)(spark, root)
    assert_same_rows(df, getattr(scores, name.upper() + "_SQL"), root, key, tol=1e-9)


def test_current_archive(spark):
    root = sf_dir("odd")
    assert_same_rows(scores.resume_point_in_archive(spark, root), scores.CURRENT_ARCHIVE_SQL, root, ["task", "model", "seed", "split", "id"])


def test_approx_profile_within_bounds(spark):
    import duckdb
    root = sf_dir("sf0.01")
    got = {(r.task, r.model): r for r in scores.approx_column_profile(spark, root).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""SELECT task, model, count(*) AS rows, count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS nulls,
        count(DISTINCT id) AS ids FROM '{root}/model_scores.parquet' GROUP BY ALL""").fetchall()
    for task, model, rows, nulls, ids in exact:
        r = got[(task, model)]
        assert r.rows == rows and r.nulls == nulls
        assert abs(r.approx_ids - ids) <= 0.05 * ids
        if task == "health":
            assert r.q50 is None and r.q90 is None
        else:
            vals = sorted(x[0] for x in con.execute(f"""SELECT score FROM '{root}/model_scores.parquet'
                WHERE task = '{task}' AND model = '{model}' AND score IS NOT NULL AND NOT isnan(score)""").fetchall())
            for q, est in ((0.5, r.q50), (0.9, r.q90)):
                target = q * len(vals)
                rank_lo = sum(v < est for v in vals)
                rank_hi = sum(v <= est for v in vals)
                assert rank_lo - 0.01 * len(vals) - 1 <= target <= rank_hi + 0.01 * len(vals) + 1
