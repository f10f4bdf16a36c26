"""Jobs over the archive of model scores (model_scores): current-row selection, reproduction
checks, grouped metrics, rank blends, decision calibration and promotion gates.

Every job first reduces the archive to current rows (latest ``archived_at``, ties larger
``score_id``) with one hash aggregate, after filters that the Parquet scan applies.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import blending as bl
from ..operators import metrics as mx
from ..operators.blend_auc import blend_pairs
from ..operators.joins import join_on
from ..operators.ordering import exclusive_running, pareto_front as pareto, rank_normalize as ranks, top_k, unit_bucket
from ..session import exists, run_folder
from ..sources.archive import current_rows, current_scores
from ..sources.tables import HEALTH_CLASSES, HEALTH_TARGET, load

USAGE_COMPONENTS = ["gbdt_te", "gbdt_raw", "gbdt_freq", "mlp_real", "tabm", "catb_11f", "lgbm_fast", "logreg_stack"]
HEALTH_MODELS = ["h_lgbm", "h_xgb", "h_cat", "h_mlp"]
BLEND_WEIGHTS = {"gbdt_te": 0.49, "mlp_real": 0.31, "catb_11f": 0.21}


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "model_scores")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "usage_train").select("id", F.col("addicted_label").alias("y"))


def _health_labels(spark: SparkSession, root: str) -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(c) for c in HEALTH_CLASSES]), F.col(HEALTH_TARGET)) - 1
    return load(spark, root, "health_train").select("id", HEALTH_TARGET, idx.cast("int").alias("y_idx"))


# SQL fragment: current rows of the archive, as every oracle below uses them.
CURRENT_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task, model, seed, split, id
                  ORDER BY archived_at DESC, score_id DESC) AS rn FROM model_scores) WHERE rn = 1)"""


# ------------------------------------------------------------------------------ archive checks
def verify_oof_reproduction(spark: SparkSession, root: str, tol: float = 1e-7) -> DataFrame:
    """Compare the first and the latest archived score of every re-archived key."""
    s = _scores(spark, root).filter(F.col("score").isNotNull() & ~F.isnan("score"))
    order = F.struct("archived_at", "score_id")
    per_key = s.groupBy("task", "model", "seed", "split", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("score", order).alias("_first"), F.max_by("score", order).alias("_last")
    ).filter(F.col("_n") >= 2)
    return per_key.groupBy("task", "model", "seed").agg(
        F.count(F.lit(1)).alias("compared"), F.max(F.abs(F.col("_last") - F.col("_first"))).alias("max_abs_diff")
    ).withColumn("passed", F.col("max_abs_diff") <= F.lit(tol))


VERIFY_OOF_REPRODUCTION_SQL = """
WITH v AS (SELECT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT task, model, seed, split, id, score,
             row_number() OVER (PARTITION BY task, model, seed, split, id ORDER BY archived_at, score_id) AS a,
             row_number() OVER (PARTITION BY task, model, seed, split, id ORDER BY archived_at DESC, score_id DESC) AS b,
             count(*) OVER (PARTITION BY task, model, seed, split, id) AS n FROM v),
k AS (SELECT task, model, seed, split, id, max(score) FILTER (WHERE a = 1) AS first, max(score) FILTER (WHERE b = 1) AS last
      FROM r WHERE n >= 2 GROUP BY ALL)
SELECT task, model, seed, count(*) AS compared, max(abs(last - first)) AS max_abs_diff, max(abs(last - first)) <= 1e-7 AS passed
FROM k GROUP BY task, model, seed
"""


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass profile of the archive per (task, model): exact rows and missing scores, sketch-based
    distinct ids and score quantiles (HyperLogLog++ and Greenwald-Khanna sketches)."""
    s = _scores(spark, root)
    valid = F.when(F.col("score").isNotNull() & ~F.isnan("score"), F.col("score"))
    q = F.percentile_approx(valid, [0.5, 0.9], 10000)
    return s.groupBy("task", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("score").isNull() | F.isnan("score")).alias("nulls"),
        F.approx_count_distinct("id", 0.01).alias("approx_ids"),
        q.alias("_q"),
    ).select("task", "model", "rows", "nulls", "approx_ids", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def resume_point_in_archive(spark: SparkSession, root: str) -> DataFrame:
    """Current row of every archive key with its number of versions (the archive's latest state)."""
    return current_rows(_scores(spark, root), with_versions=True).select(
        "task", "model", "seed", "split", "id", "fold", "score", "proba", "archived_at", "versions"
    )


CURRENT_ARCHIVE_SQL = """
SELECT task, model, seed, split, id, fold, score, proba, archived_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY task, model, seed, split, id ORDER BY archived_at DESC, score_id DESC) AS rn,
         count(*) OVER (PARTITION BY task, model, seed, split, id) AS versions FROM model_scores) WHERE rn = 1
"""


# ------------------------------------------------------------------------------ meta features, ranks
def assemble_meta_features(spark: SparkSession, root: str, models=USAGE_COMPONENTS) -> DataFrame:
    """One wide row per (split, id): the fold and one current score column per component model."""
    cur = current_scores(_scores(spark, root), "usage", models=models, seeds=[0])
    wide = cur.groupBy("split", "id").pivot("model", list(models)).agg(F.first("score"))
    folds = cur.groupBy("split", "id").agg(F.max("fold").alias("fold"))
    return wide.join(folds, ["split", "id"]).select("split", "id", "fold", *[F.col(m).alias(f"pred_{m}") for m in models])


ASSEMBLE_META_FEATURES_SQL = f"""
SELECT split, id, max(fold) AS fold, {', '.join(f"max(score) FILTER (WHERE model = '{m}') AS pred_{m}" for m in USAGE_COMPONENTS)}
FROM {CURRENT_SQL} c WHERE task = 'usage' AND seed = 0 AND model IN ({', '.join(f"'{m}'" for m in USAGE_COMPONENTS)})
GROUP BY split, id
"""


def rank_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Average-tie rank / count of each current usage score within (model, seed, split)."""
    cur = current_scores(_scores(spark, root), "usage", drop_nan=True)
    return ranks(cur, "score", ["model", "seed", "split"]).select("model", "seed", "split", "id", "rank")


RANK_NORMALIZE_SQL = f"""
WITH c AS (SELECT * FROM {CURRENT_SQL} WHERE task = 'usage' AND score IS NOT NULL AND NOT isnan(score))
SELECT model, seed, split, id,
       (rank() OVER w - 1 + (count(*) OVER (PARTITION BY model, seed, split, score) + 1) / 2.0) / count(*) OVER (PARTITION BY model, seed, split) AS rank
FROM c WINDOW w AS (PARTITION BY model, seed, split ORDER BY score)
"""


def _auc_sql(source: str, by: str) -> str:
    """Exact grouped ROC AUC (ties half) over ``source(by..., score, y)``."""
    return f"""
(SELECT {by}, sum(pos + neg) AS rows, sum(pos) AS positives,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
 FROM (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY {by} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
       FROM (SELECT {by}, score, sum(y) AS pos, sum(1 - y) AS neg FROM {source} GROUP BY {by}, score))
 GROUP BY {by})"""


def _scored(spark: SparkSession, root: str, splits, models=None, model_like=None, seeds=None) -> DataFrame:
    cur = current_scores(_scores(spark, root), "usage", models=models, splits=splits, seeds=seeds, model_like=model_like, drop_nan=True)
    return cur.join(_labels(spark, root), "id")


_LABELLED_SQL = f"(SELECT c.*, u.addicted_label AS y FROM {CURRENT_SQL} c JOIN usage_train u USING (id) WHERE task = 'usage' AND score IS NOT NULL AND NOT isnan(score))"


# ------------------------------------------------------------------------------ grouped metrics
def grouped_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of every (model, seed, fold) over out-of-fold and holdout rows in one pass."""
    df = _scored(spark, root, ["oof", "holdout"])
    return mx.roc_auc(df, "y", "score", ["model", "seed", "fold"])


GROUPED_ROC_AUC_SQL = "SELECT * FROM " + _auc_sql(f"(SELECT * FROM {_LABELLED_SQL} WHERE split IN ('oof', 'holdout'))", "model, seed, fold")


def oof_fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pooled out-of-fold AUC and fold mean, population std, worst fold and robust score."""
    df = _scored(spark, root, ["oof"])
    per_fold = mx.roc_auc(df, "y", "score", ["model", "seed", "fold"], unit_bucket("score"))
    pooled = mx.roc_auc(df, "y", "score", ["model", "seed"], unit_bucket("score")).select("model", "seed", F.col("auc").alias("pooled_auc"))
    summ = mx.fold_summary(per_fold, "auc", ["model", "seed"])
    return pooled.join(summ, ["model", "seed"], "left").select(
        "model", "seed", "folds", "pooled_auc", F.col("mean").alias("mean_auc"), F.col("std").alias("std_auc"),
        F.col("worst").alias("worst_auc"), "robust",
    )


_OOF = f"(SELECT * FROM {_LABELLED_SQL} WHERE split = 'oof')"
OOF_FOLD_SUMMARY_SQL = f"""
WITH f AS (SELECT * FROM {_auc_sql(_OOF, 'model, seed, fold')} WHERE auc IS NOT NULL),
p AS (SELECT * FROM {_auc_sql(_OOF, 'model, seed')})
SELECT p.model, p.seed, CAST(count(f.auc) AS INTEGER) AS folds, any_value(p.auc) AS pooled_auc, avg(f.auc) AS mean_auc,
       stddev_pop(f.auc) AS std_auc, min(f.auc) AS worst_auc, avg(f.auc) - 0.5 * stddev_pop(f.auc) AS robust
FROM p LEFT JOIN f USING (model, seed) GROUP BY p.model, p.seed
"""


def top_trials_leaderboard(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three screening trials with the best fold-0 ROC AUC (ties by model name)."""
    df = _scored(spark, root, ["oof"], model_like="trial_%")
    auc = mx.roc_auc(df, "y", "score", ["model"])
    best = top_k(auc.filter(F.col("auc").isNotNull()), [F.col("auc").desc(), F.col("model").asc()], k)
    return best.select(F.col("position").cast("int"), "model", "rows", "auc")


TOP_TRIALS_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY auc DESC, model) AS INTEGER) AS position, model, rows, auc
FROM {_auc_sql(f"(SELECT * FROM {_LABELLED_SQL} WHERE split = 'oof' AND model LIKE 'trial_%')", 'model')}
WHERE auc IS NOT NULL ORDER BY auc DESC, model LIMIT 3
"""


def _binary_log_loss(p: Column, y: Column, eps: float = 1e-12) -> Column:
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def pareto_front(spark: SparkSession, root: str) -> DataFrame:
    """Screening trials not beaten on both ROC AUC (higher) and log loss (lower)."""
    df = _scored(spark, root, ["oof"], model_like="trial_%")
    auc = mx.roc_auc(df, "y", "score", ["model"]).select("model", "auc")
    ll = df.groupBy("model").agg(F.avg(_binary_log_loss(F.col("score"), F.col("y"))).alias("log_loss"))
    trials = auc.join(ll, "model").filter(F.col("auc").isNotNull())
    return pareto(trials, "auc", "log_loss").select("model", "auc", "log_loss")


PARETO_FRONT_SQL = f"""
WITH a AS (SELECT model, auc FROM {_auc_sql(f"(SELECT * FROM {_LABELLED_SQL} WHERE split = 'oof' AND model LIKE 'trial_%')", 'model')}),
l AS (SELECT model, avg(-(y * ln(least(greatest(score, 1e-12), 1 - 1e-12)) + (1 - y) * ln(1 - least(greatest(score, 1e-12), 1 - 1e-12)))) AS log_loss
      FROM {_LABELLED_SQL} WHERE split = 'oof' AND model LIKE 'trial_%' GROUP BY model),
t AS (SELECT * FROM a JOIN l USING (model) WHERE auc IS NOT NULL)
SELECT model, auc, log_loss FROM t x WHERE NOT EXISTS (
  SELECT 1 FROM t o WHERE o.auc >= x.auc AND o.log_loss <= x.log_loss AND (o.auc > x.auc OR o.log_loss < x.log_loss))
"""


def secondary_metrics(spark: SparkSession, root: str, model: str = "gbdt_te", seed: int = 0) -> DataFrame:
    """Average precision, a ten-bin calibration table and ROC AUC per stored gender value."""
    df = _scored(spark, root, ["oof"], models=[model], seeds=[seed])
    df = df.join(load(spark, root, "usage_train").select("id", "gender"), "id")
    ap = mx.average_precision(df, "y", "score").select(
        F.lit("pr_auc").alias("kind"), F.lit(None).cast("string").alias("bin"), F.lit(None).cast("long").alias("rows"),
        F.lit(None).cast("double").alias("mean_score"), F.col("ap").alias("value"),
    )
    b = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int").cast("string")
    cal = df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"), F.avg(F.col("y").cast("double")).alias("value")
    ).select(F.lit("calibration").alias("kind"), "bin", "rows", "mean_score", "value")
    sub = mx.roc_auc(df.withColumn("bin", F.coalesce("gender", F.lit("missing"))), "y", "score", ["bin"]).select(
        F.lit("subgroup_auc").alias("kind"), "bin", "rows", F.lit(None).cast("double").alias("mean_score"), F.col("auc").alias("value")
    )
    return ap.unionByName(cal).unionByName(sub)


_SEC = f"(SELECT x.*, u.gender FROM {_LABELLED_SQL} x JOIN usage_train u USING (id) WHERE split = 'oof' AND model = 'gbdt_te' AND seed = 0)"
SECONDARY_METRICS_SQL = f"""
WITH d AS {_SEC},
c AS (SELECT score, sum(y) AS pos, count(*) AS n FROM d GROUP BY score),
r AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS seen, sum(pos) OVER () AS p FROM c)
SELECT 'pr_auc' AS kind, NULL AS bin, NULL::BIGINT AS rows, NULL::DOUBLE AS mean_score, sum(tp / seen * pos / p) AS value FROM r
UNION ALL
SELECT 'calibration', CAST(CAST(least(floor(score * 10), 9) AS INTEGER) AS VARCHAR), count(*), avg(score), avg(y) FROM d GROUP BY 2
UNION ALL
SELECT 'subgroup_auc', bin, rows, NULL, auc FROM {_auc_sql("(SELECT COALESCE(gender, 'missing') AS bin, score, y FROM d)", 'bin')}
"""


def prediction_correlation(spark: SparkSession, root: str, models=USAGE_COMPONENTS) -> DataFrame:
    """Pearson and Spearman correlation of every pair of component models over shared ids."""
    cur = current_scores(_scores(spark, root), "usage", models=models, splits=["oof"], seeds=[0], drop_nan=True)
    a = cur.select(F.col("model").alias("model_a"), "id", F.col("score").alias("score_a"))
    b = cur.select(F.col("model").alias("model_b"), "id", F.col("score").alias("score_b"))
    # Pairs of models per id: a fixed fan-out of at most models^2 / 2 per id, not pairs of rows.
    pairs = a.join(b, "id").filter(F.col("model_a") < F.col("model_b"))
    return mx.correlations(pairs, "score_a", "score_b", ["model_a", "model_b"]).select("model_a", "model_b", "rows", "pearson", "spearman")


PREDICTION_CORRELATION_SQL = f"""
WITH c AS (SELECT model, id, score FROM {CURRENT_SQL} WHERE task = 'usage' AND seed = 0 AND split = 'oof'
           AND score IS NOT NULL AND NOT isnan(score) AND model IN ({', '.join(f"'{m}'" for m in USAGE_COMPONENTS)})),
p AS (SELECT a.model AS model_a, b.model AS model_b, a.id, a.score AS sa, b.score AS sb FROM c a JOIN c b ON a.id = b.id AND a.model < b.model),
r AS (SELECT *, rank() OVER (PARTITION BY model_a, model_b ORDER BY sa) + (count(*) OVER (PARTITION BY model_a, model_b, sa) - 1) / 2.0 AS ra,
               rank() OVER (PARTITION BY model_a, model_b ORDER BY sb) + (count(*) OVER (PARTITION BY model_a, model_b, sb) - 1) / 2.0 AS rb FROM p)
SELECT model_a, model_b, count(*) AS rows, corr(sa, sb) AS pearson, corr(ra, rb) AS spearman FROM r GROUP BY model_a, model_b
"""


# ------------------------------------------------------------------------------ health decisions
def _health_rows(spark: SparkSession, root: str, models=None, splits=("oof",)) -> DataFrame:
    cur = current_scores(_scores(spark, root), "health", models=models, splits=list(splits))
    # A row without a probability vector carries no decision, so it is not scored.
    return cur.filter(F.col("proba").isNotNull()).join(_health_labels(spark, root), "id")


def health_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled 3 x 3 confusion counts of argmax decisions per model, with row shares."""
    df = _health_rows(spark, root).withColumn("pred_class", mx.argmax_label("proba", HEALTH_CLASSES))
    df = df.withColumnRenamed(HEALTH_TARGET, "true_class")
    return mx.confusion_matrix(df, "true_class", "pred_class", HEALTH_CLASSES, ["model"])


_HEALTH_SQL = f"""(SELECT c.model, c.seed, c.fold, c.split, c.id, c.proba, h.health_condition AS true_class,
  ['at-risk', 'fit', 'unhealthy'][list_position(c.proba, list_max(c.proba))] AS pred_class
  FROM {CURRENT_SQL} c JOIN health_train h USING (id) WHERE c.task = 'health' AND c.split = 'oof' AND c.proba IS NOT NULL)"""
HEALTH_CONFUSION_MATRIX_SQL = f"""
WITH d AS {_HEALTH_SQL},
g AS (SELECT m.model, t.c AS true_class, p.c AS pred_class FROM (SELECT DISTINCT model FROM d) m,
      (SELECT unnest(['at-risk', 'fit', 'unhealthy']) AS c) t, (SELECT unnest(['at-risk', 'fit', 'unhealthy']) AS c) p),
n AS (SELECT model, true_class, pred_class, count(*) AS cnt FROM d GROUP BY ALL),
f AS (SELECT g.*, COALESCE(n.cnt, 0) AS count FROM g LEFT JOIN n USING (model, true_class, pred_class)),
t AS (SELECT model, true_class, sum(count) AS tr, sum(count) FILTER (WHERE true_class = pred_class) AS tp FROM f GROUP BY ALL),
a AS (SELECT model, sum(count) AS n FROM f GROUP BY model)
SELECT f.model, f.true_class, f.pred_class, f.count, CASE WHEN t.tr > 0 THEN f.count / t.tr ELSE 0 END AS share,
       CASE WHEN t.tr > 0 THEN t.tp / t.tr ELSE 0 END AS recall, t.tr / a.n AS prevalence
FROM f JOIN t USING (model, true_class) JOIN a USING (model)
"""


def _pred_idx(proba: str = "proba") -> Column:
    return bl.argmax_index(F.col(proba))


def health_decision_scores(spark: SparkSession, root: str) -> DataFrame:
    """Balanced accuracy, accuracy, macro and weighted F1 per (model, fold) and pooled (fold NULL)."""
    df = _health_rows(spark, root).withColumn("pred_idx", _pred_idx())
    counts = bl.class_counts(df, "y_idx", "pred_idx", 3, ["model", "fold"])
    k = len(HEALTH_CLASSES)
    # Folds per model are few, so the pooled row is the sum of the per-fold counts.
    pooled = counts.groupBy("model").agg(*[F.sum(c).alias(c) for c in counts.columns if c not in ("model", "fold")]).withColumn(
        "fold", F.lit(None).cast("int")
    )
    both = counts.unionByName(pooled)
    return bl.class_scores(both, k).select("model", "fold", F.col("rows").cast("long"), "balanced_accuracy", "accuracy", "macro_f1", "weighted_f1")


def _scores_sql(by: str, src: str) -> str:
    cls = ["at-risk", "fit", "unhealthy"]
    n = {c: f"count(*) FILTER (WHERE true_class = '{c}')" for c in cls}
    tp = {c: f"count(*) FILTER (WHERE true_class = '{c}' AND pred_class = '{c}')" for c in cls}
    pc = {c: f"count(*) FILTER (WHERE pred_class = '{c}')" for c in cls}
    ba = " + ".join(f"CASE WHEN {n[c]} > 0 THEN {tp[c]} / {n[c]} ELSE 0 END" for c in cls)
    f1 = {c: f"CASE WHEN {n[c]} + {pc[c]} > 0 THEN 2 * {tp[c]} / ({n[c]} + {pc[c]}) ELSE 0 END" for c in cls}
    present = " + ".join(f"CASE WHEN {n[c]} + {pc[c]} > 0 THEN 1 ELSE 0 END" for c in cls)
    return (f"SELECT {by}, count(*) AS rows, ({ba}) / 3.0 AS balanced_accuracy, ({' + '.join(tp.values())}) / count(*) AS accuracy, "
            f"({' + '.join(f1.values())}) / ({present}) AS macro_f1, ({' + '.join(f'{n[c]} * {f1[c]}' for c in cls)}) / count(*) AS weighted_f1 "
            f"FROM {src}")


HEALTH_DECISION_SCORES_SQL = (
    _scores_sql("model, fold", f"{_HEALTH_SQL} GROUP BY model, fold") + " UNION ALL "
    + _scores_sql("model, NULL AS fold", f"{_HEALTH_SQL} GROUP BY model")
)


def multiclass_log_loss(spark: SparkSession, root: str, smoothing: float = 0.1) -> DataFrame:
    """Class-balanced cross-entropy of archived probability vectors, plain and label-smoothed."""
    df = _health_rows(spark, root)
    nc = df.groupBy("model", "y_idx").agg(F.count(F.lit(1)).alias("_nc"))
    n = df.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    k = len(HEALTH_CLASSES)
    j = df.join(nc, ["model", "y_idx"]).join(n, "model").withColumn("_w", F.col("_n") / (F.lit(k) * F.col("_nc")))
    plain = mx.log_loss_terms("proba", F.col("y_idx"), k)
    smooth = mx.log_loss_terms("proba", F.col("y_idx"), k, smoothing)
    return j.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(F.col("_w") * plain) / F.sum("_w")).alias("plain"),
        (F.sum(F.col("_w") * smooth) / F.sum("_w")).alias("smoothed"),
    )


MULTICLASS_LOG_LOSS_SQL = f"""
WITH d AS (SELECT *, list_position(['at-risk', 'fit', 'unhealthy'], true_class) AS yi FROM {_HEALTH_SQL}),
w AS (SELECT d.*, count(*) OVER (PARTITION BY model) / (3.0 * count(*) OVER (PARTITION BY model, yi)) AS wt FROM d)
SELECT model, count(*) AS rows, sum(wt * -ln(greatest(proba[yi], 1e-12))) / sum(wt) AS plain,
       sum(wt * -( (0.1 / 3 + CASE WHEN yi = 1 THEN 0.9 ELSE 0 END) * ln(greatest(proba[1], 1e-15))
                 + (0.1 / 3 + CASE WHEN yi = 2 THEN 0.9 ELSE 0 END) * ln(greatest(proba[2], 1e-15))
                 + (0.1 / 3 + CASE WHEN yi = 3 THEN 0.9 ELSE 0 END) * ln(greatest(proba[3], 1e-15)))) / sum(wt) AS smoothed
FROM w GROUP BY model
"""


def average_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Mean current score over seeds (valid scores only) and elementwise mean probability vectors."""
    cur = current_rows(_scores(spark, root).select("score_id", "task", "model", "seed", "split", "id", "score", "proba", "archived_at"))
    key = ["task", "model", "split", "id"]
    valid = F.when(F.col("score").isNotNull() & ~F.isnan("score"), F.col("score"))
    base = cur.groupBy(*key).agg(F.count(F.lit(1)).alias("seeds"), F.avg(valid).alias("score"))
    elems = cur.filter(F.col("proba").isNotNull()).select(*key, F.posexplode("proba").alias("pos", "p"))
    means = elems.groupBy(*key, "pos").agg(F.avg("p").alias("p"))
    vec = means.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("pos", "p"))).alias("_v")).select(
        *key, F.transform("_v", lambda x: x["p"]).alias("proba")
    )
    return base.join(vec, key, "left").select(*key, "seeds", "score", "proba")


AVERAGE_PREDICTIONS_SQL = f"""
WITH c AS {CURRENT_SQL},
e AS (SELECT task, model, split, id, pos, avg(p) AS p FROM (SELECT task, model, split, id, unnest(proba) AS p,
      generate_subscripts(proba, 1) AS pos FROM c WHERE proba IS NOT NULL) GROUP BY ALL),
v AS (SELECT task, model, split, id, list(p ORDER BY pos) AS proba FROM e GROUP BY ALL),
b AS (SELECT task, model, split, id, count(*) AS seeds, avg(CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN score END) AS score FROM c GROUP BY ALL)
SELECT b.*, v.proba FROM b LEFT JOIN v USING (task, model, split, id)
"""


def pseudo_label_rows(spark: SparkSession, root: str, model: str = "h_lgbm", threshold: float = 0.99, weight: float = 0.25) -> DataFrame:
    """Training rows with balanced weights plus confidently predicted test rows (argmax label)."""
    test = load(spark, root, "health_test").select("id")
    cur = current_scores(_scores(spark, root), "health", models=[model], splits=["test"])
    conf = cur.join(test, "id", "left_semi").filter(F.array_max("proba") > F.lit(threshold))
    pseudo = conf.select(F.lit("pseudo").alias("source"), "id", mx.argmax_label("proba", HEALTH_CLASSES).alias(HEALTH_TARGET),
                         F.lit(weight).alias("weight"))
    train = load(spark, root, "health_train")
    from ..operators.encoders import class_weight_table

    w = class_weight_table(train, HEALTH_TARGET)
    real = train.join(F.broadcast(w), HEALTH_TARGET).select(F.lit("real").alias("source"), "id", HEALTH_TARGET, "weight")
    return real.unionByName(pseudo)


PSEUDO_LABEL_ROWS_SQL = f"""
WITH c AS (SELECT x.* FROM {CURRENT_SQL} x WHERE task = 'health' AND model = 'h_lgbm' AND split = 'test' AND id IN (SELECT id FROM health_test)),
k AS (SELECT health_condition, count(*) AS nc FROM health_train GROUP BY 1), t AS (SELECT sum(nc) AS n, count(*) AS kk FROM k)
SELECT 'real' AS source, h.id, h.health_condition, t.n / (t.kk * k.nc) AS weight FROM health_train h JOIN k USING (health_condition), t
UNION ALL
SELECT 'pseudo', id, ['at-risk', 'fit', 'unhealthy'][list_position(proba, list_max(proba))], 0.25 FROM c WHERE list_max(proba) > 0.99
"""


# ------------------------------------------------------------------------------ blends
def _wide_components(spark: SparkSession, root: str, models, splits=None, drop_nan=False) -> DataFrame:
    cur = current_scores(_scores(spark, root), "usage", models=models, splits=splits, seeds=[0], drop_nan=drop_nan)
    wide = cur.groupBy("split", "id").pivot("model", list(models)).agg(F.first("score"), F.max("fold").alias("fold"))
    cols = [F.col(f"{m}_first(score)").alias(m) for m in models]
    fold = F.coalesce(*[F.col(f"{m}_fold") for m in models]).alias("fold")
    out = wide.select("split", "id", fold, *cols)
    for m in models:  # a NaN score is a score: only NULL means that the model has none
        out = out.filter(F.col(m).isNotNull())
    return out


def weighted_blend(spark: SparkSession, root: str, weights=BLEND_WEIGHTS) -> DataFrame:
    """Fixed-weight blend (weights normalised to sum 1) of the ids scored by every component."""
    names = list(weights)
    w = bl.normalise(list(weights.values()))
    wide = _wide_components(spark, root, names)
    return wide.select("split", "id", bl.weighted_sum([F.col(m) for m in names], w).alias("blend"))


def _blend_sql(expr_fn) -> str:
    names = list(BLEND_WEIGHTS)
    w = bl.normalise(list(BLEND_WEIGHTS.values()))
    piv = ", ".join(f"max(score) FILTER (WHERE model = '{m}') AS {m}" for m in names)
    return f"""
WITH c AS (SELECT split, id, {piv} FROM {CURRENT_SQL} WHERE task = 'usage' AND seed = 0 GROUP BY split, id)
SELECT split, id, {expr_fn(names, w)} AS blend FROM c WHERE {' AND '.join(f'{m} IS NOT NULL' for m in names)}
"""


WEIGHTED_BLEND_SQL = _blend_sql(lambda names, w: " + ".join(f"{wi!r} * {m}" for m, wi in zip(names, w)))


def logit_blend(spark: SparkSession, root: str, weights=BLEND_WEIGHTS) -> DataFrame:
    """Weighted mean in log-odds of the clipped component scores, mapped back by the sigmoid."""
    names = list(weights)
    w = bl.normalise(list(weights.values()))
    wide = _wide_components(spark, root, names)
    return wide.select("split", "id", bl.sigmoid(bl.weighted_sum([bl.logit(F.col(m)) for m in names], w)).alias("blend"))


def _logit_sql(names, w) -> str:
    lg = lambda m: f"CASE WHEN isnan({m}) THEN {m} ELSE ln(least(greatest({m}, 1e-7), 1 - 1e-7) / (1 - least(greatest({m}, 1e-7), 1 - 1e-7))) END"
    return "1 / (1 + exp(-(" + " + ".join(f"{wi!r} * {lg(m)}" for m, wi in zip(names, w)) + ")))"


LOGIT_BLEND_SQL = _blend_sql(_logit_sql)


def simplex_grid(n_models: int, steps: int) -> list[tuple[float, ...]]:
    """All weight vectors on a simplex grid with ``steps`` divisions, first weight descending,
    then the second descending."""
    out = []
    if n_models == 3:
        for i in range(steps, -1, -1):
            for j in range(steps - i, -1, -1):
                out.append((i / steps, j / steps, (steps - i - j) / steps))
    elif n_models == 2:
        out = [(i / steps, (steps - i) / steps) for i in range(steps, -1, -1)]
    else:
        raise ValueError("grids are defined for two or three models")
    return out


def search_blend_grid(spark: SparkSession, root: str, models=("gbdt_te", "mlp_real", "catb_11f"), steps: int = 20) -> DataFrame:
    """ROC AUC of every weight vector on the 0.05 simplex grid; the first best is flagged."""
    models = list(models)
    wide = _wide_components(spark, root, models, splits=["oof"], drop_nan=True).join(_labels(spark, root), "id")
    grid = simplex_grid(len(models), steps)
    pairs, positives, negatives = (counts.ravel() for counts in blend_pairs(wide.filter(F.col("y").isNotNull()), [F.col(m) for m in models], F.col("y") == 1, grid))
    if not positives[0] + negatives[0]:
        grid = []
    aucs = [float(n / (p * q)) if p and q else None for n, p, q in zip(pairs, positives, negatives)]
    best = max(range(len(grid)), key=lambda i: (-1.0 if aucs[i] is None else aucs[i], -i), default=None)
    return spark.createDataFrame([(*weights, aucs[i], i == best) for i, weights in enumerate(grid)],
                                 f"{', '.join(f'w_{m} double' for m in models)}, auc double, best boolean")


def _search_sql() -> str:
    vals = ", ".join(f"({i}, CAST({a!r} AS DOUBLE), CAST({b!r} AS DOUBLE), CAST({c!r} AS DOUBLE))" for i, (a, b, c) in enumerate(simplex_grid(3, 20)))
    piv = ", ".join(f"max(score) FILTER (WHERE model = '{m}') AS {m}" for m in ("gbdt_te", "mlp_real", "catb_11f"))
    src = f"""(SELECT g.cand, g.w_gbdt_te, g.w_mlp_real, g.w_catb_11f, g.w_gbdt_te * c.gbdt_te + g.w_mlp_real * c.mlp_real + g.w_catb_11f * c.catb_11f AS score, u.addicted_label AS y
  FROM (SELECT id, {piv} FROM {CURRENT_SQL} WHERE task = 'usage' AND seed = 0 AND split = 'oof' AND score IS NOT NULL AND NOT isnan(score) GROUP BY id) c
  JOIN usage_train u USING (id), (VALUES {vals}) g(cand, w_gbdt_te, w_mlp_real, w_catb_11f)
  WHERE c.gbdt_te IS NOT NULL AND c.mlp_real IS NOT NULL AND c.catb_11f IS NOT NULL)"""
    return f"""
SELECT w_gbdt_te, w_mlp_real, w_catb_11f, auc, row_number() OVER (ORDER BY auc DESC, cand) = 1 AS best
FROM {_auc_sql(src, 'cand, w_gbdt_te, w_mlp_real, w_catb_11f')}
"""


SEARCH_BLEND_GRID_SQL = _search_sql()
