"""Out-of-fold model training of the binary survey task: fold-local features,
one boosted-tree model per development fold, archived scores, feature-variant and block
ablations, and per-fold feature importances.

Fold-local features of all five folds are computed in one pass: every learned feature is an
array with one value per outer fold (frequency shares and cross-fitted target means fitted on
the development rows outside that fold), so the design is built once, written to the shared
checkpoint folder, and each fold's model reads its own slice of it. The sealed holdout and the
test rows never feed a fit, an encoder or an early stop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import scalar as fx
from ..functions.hashing import unit_hash
from ..operators import boosting as bt
from ..operators import encoders as enc
from ..operators.encoders import fold_local_encodings
from ..operators import metrics as mx
from ..session import checkpoint_root, run_folder, spread
from ..sources.archive import archive_predictions
from ..sources.tables import USAGE_CATEGORICAL, USAGE_FEATURES, USAGE_NUMERIC, USAGE_TARGET, load
from .survey import sealed_folds

FOLDS = 5
SEED = 42
MISSING_FILL = -1.0
# Share of each fold's training rows set aside for early stopping.
EARLY_STOP_SHARE = 0.1
VARIANTS = ["raw", "freq_missing", "target_enc"]
# Feature blocks of the block ablation.
BLOCKS = {
    "time": ["daily_screen_time_hours", "social_media_hours", "gaming_hours", "work_study_hours", "weekend_screen_time"],
    "activity": ["notifications_per_day", "app_opens_per_day"],
    "profile": ["age", "gender"],
    "wellbeing": ["sleep_hours", "stress_level", "academic_work_impact"],
}


def _key(c: str) -> str:
    return f"{c}__key"


def binary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with their sealed fold (0..4, holdout -2) and test rows (fold -1)."""
    train = load(spark, root, "usage_train", nan_as_null=True)
    test = load(spark, root, "usage_test", nan_as_null=True)
    folds = sealed_folds(spark, root).select("id", "fold")
    t = train.join(folds, "id").select(
        "id", F.when(F.col("fold") == -2, F.lit("holdout")).otherwise(F.lit("oof")).alias("split"), "fold", *USAGE_FEATURES,
        F.col(USAGE_TARGET).alias("label"))
    u = test.select("id", F.lit("test").alias("split"), F.lit(-1).alias("fold"), *USAGE_FEATURES, F.lit(None).cast("int").alias("label"))
    return t.unionByName(u)


def binary_design(spark: SparkSession, root: str, k: int = FOLDS) -> DataFrame:
    """Every row with raw inputs, missing flags, category codes and per-fold arrays of frequency
    shares and cross-fitted target means of every column, written once to the checkpoint folder."""
    rows = binary_rows(spark, root)
    rows = fx.missing_features(rows, USAGE_FEATURES, prefix="miss_", count_col="miss_count")
    # Exact-value keys of every column: numerics as two-decimal strings, categories as stored.
    keys = [fx.exact_value_category(c).alias(_key(c)) for c in USAGE_NUMERIC] + [
        F.coalesce(F.col(c), F.lit("missing")).alias(_key(c)) for c in USAGE_CATEGORICAL]
    rows = rows.select("*", *keys)
    # Category codes come from a label-free vocabulary over training and test rows.
    rows = _with_codes(rows, enc.shared_vocabulary([rows], USAGE_CATEGORICAL))
    key_cols = [_key(c) for c in USAGE_FEATURES]
    rows = rows.withColumn("_inner", F.pmod(F.col("id"), F.lit(5)).cast("int"))
    checkpoint_root(spark)
    # The encoder reads its input three times; start it from a checkpoint of the coded rows.
    coded = rows.checkpoint()
    coded = spread(coded, coded.count())
    rows = fold_local_encodings(coded, key_cols, k)
    rows = rows.withColumn("_early_stop", unit_hash(SEED + 1, F.col("id")) < EARLY_STOP_SHARE)
    # Every fold reads its own columns, so the rows are stored by column.
    folder = run_folder(spark, "binary_design")
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _with_codes(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    return enc.apply_codes(rows, vocab, USAGE_CATEGORICAL, suffix="_code")


def _raw_inputs(cols: Sequence[str]) -> list[tuple[str, Column]]:
    out = []
    for c in cols:
        if c in USAGE_NUMERIC:
            out.append((c, F.coalesce(F.col(c), F.lit(MISSING_FILL))))
        else:
            out.append((f"{c}_code", F.col(f"{c}_code").cast("double")))
    return out


def variant_inputs(variant: str, f: Column | int, drop: Sequence[str] = ()) -> list[tuple[str, Column]]:
    """Named model inputs of a feature variant for outer fold ``f``, without the ``drop`` columns."""
    cols = [c for c in USAGE_FEATURES if c not in drop]
    idx = (f if isinstance(f, Column) else F.lit(f)) + 1
    inputs = _raw_inputs(cols)
    if variant in ("freq_missing", "target_enc"):
        inputs += [(f"miss_{c}", F.col(f"miss_{c}").cast("double")) for c in cols]
        inputs += [("miss_count", sum((F.col(f"miss_{c}") for c in cols), F.lit(0)).cast("double"))]
        inputs += [(f"{c}_freq", F.element_at(f"{_key(c)}_freq", idx)) for c in cols]
    if variant == "target_enc":
        inputs += [(f"{c}_te", F.element_at(f"{_key(c)}_te", idx)) for c in cols]
    return inputs


def _fold_frame(design: DataFrame, inputs: list[tuple[str, Column]]) -> DataFrame:
    return design.select("id", "split", "fold", F.col("label").cast("double").alias("label"), "_early_stop",
                         *[c.cast("double").alias(n) for n, c in inputs])


def fit_folds(design: DataFrame, fits: Sequence[tuple[int, list[tuple[str, Column]]]], max_iter: int = 60, max_depth: int = 5,
              seed: int = SEED) -> list[tuple[bt.Trees, DataFrame]]:
    """Fit one model per ``(fold, inputs)`` on development rows outside the fold (early stopping on an inner hash
    split of them), all in the same passes; returns each model with the scored rows it may score."""
    # Fits of one fold share a frame that holds each of their inputs once.
    columns = {f: {} for f, _ in fits}
    names = [[columns[f].setdefault(repr(c), (f"input_{len(columns[f])}", c))[0] for _, c in inputs] for f, inputs in fits]
    frames = {f: _fold_frame(design, list(shared.values())) for f, shared in columns.items()}
    train = [frame.filter(F.col("fold").between(0, FOLDS - 1) & (F.col("fold") != f)) for f, frame in frames.items()]
    growth = bt.Growth(max_iter, max_depth, row_share=0.8, binary=True, tolerance=0.001, seed=seed)
    models = bt.fit_together(train, [(list(frames).index(f), inputs, growth) for (f, _), inputs in zip(fits, names)], ["id"])
    return [(model, frames[f].filter((F.col("fold") == f) | (F.col("fold") < 0)).select(
        "id", "split", "fold", "label", F.lit(f).alias("model_fold"), model.prediction().alias("score")))
        for model, (f, _) in zip(models, fits)]


def oof_scores(design: DataFrame, variant: str, drop: Sequence[str] = (), k: int = FOLDS, max_iter: int = 60):
    """Fit the ``k`` fold models of one variant; returns per-row scores (out-of-fold rows from the model that
    did not see them, holdout and test rows averaged over the fold models) and the fitted models."""
    fitted = fit_folds(design, [(f, variant_inputs(variant, f, drop)) for f in range(k)], max_iter=max_iter)
    scored = reduce(DataFrame.unionByName, [s for _, s in fitted])
    scores = scored.groupBy("id", "split", "fold").agg(F.avg("score").alias("score"), F.first("label").alias("label"))
    return scores, [m for m, _ in fitted]


def _compared(design: DataFrame, versions: dict[str, tuple[str, Sequence[str]]], name_col: str) -> DataFrame:
    """Out-of-fold scores of several ``name: (variant, dropped columns)``, with the same folds and learner."""
    fits = [(name, f, variant_inputs(variant, f, drop)) for name, (variant, drop) in versions.items() for f in range(FOLDS)]
    fitted = fit_folds(design, [(f, inputs) for _, f, inputs in fits])
    checkpoint_root(design.sparkSession)
    return reduce(DataFrame.unionByName, [scored.filter(F.col("split") == "oof").select(F.lit(name).alias(name_col), "fold", "label", "score")
                                          for (name, _, _), (_, scored) in zip(fits, fitted)]).checkpoint()


def binary_oof_training(spark: SparkSession, root: str, out_dir: str | None = None, model_name: str = "gbdt_te") -> DataFrame:
    """Fold models on fold-local features; archives and returns out-of-fold, holdout and test scores."""
    out_dir = out_dir or run_folder(spark, "binary_oof")
    design = binary_design(spark, root)
    scores, _ = oof_scores(design, "target_enc")
    archived = scores.select(F.lit(model_name).alias("model"), "split", "fold", "id", "score")
    archive_predictions(archived, f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores").filter(F.col("model") == model_name).select(
        "id", "split", F.col("fold").cast("int"), "score")


def binary_feature_ablation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-fold and pooled out-of-fold ROC AUC of the three feature variants with the same folds
    and learner; the best pooled variant is flagged and the report written."""
    out_dir = out_dir or run_folder(spark, "feature_ablation")
    design = binary_design(spark, root)
    scores = _compared(design, {v: (v, ()) for v in VARIANTS}, "variant")
    per_fold = mx.roc_auc(scores, "label", "score", ["variant", "fold"]).select("variant", F.col("fold").cast("int"), "auc")
    pooled = mx.roc_auc(scores, "label", "score", ["variant"]).select("variant", F.lit(None).cast("int").alias("fold"), "auc")
    results = per_fold.unionByName(pooled)
    results.write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    metrics = spark.read.parquet(f"{out_dir}/metrics")
    order = F.array_position(F.array(*[F.lit(v) for v in VARIANTS]), F.col("variant"))
    pooled = metrics.filter(F.col("fold").isNull())
    best = pooled.orderBy(F.col("auc").desc(), order.asc()).select("variant").limit(1).withColumn("_best", F.lit(True))
    out = metrics.join(best, "variant", "left").select(
        "variant", "fold", "auc", (F.col("fold").isNull() & F.coalesce("_best", F.lit(False))).alias("best"))
    out.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/report")
    return out


def block_ablation(spark: SparkSession, root: str, variant: str = "raw") -> DataFrame:
    """Pooled out-of-fold AUC without each feature block and its drop from the full model."""
    design = binary_design(spark, root)
    scores = _compared(design, {block: (variant, cols) for block, cols in {"none": [], **BLOCKS}.items()}, "block")
    auc = {row.block: row.auc for row in mx.roc_auc(scores, "label", "score", ["block"]).collect()}  # one row a block
    return spark.createDataFrame([(b, auc[b], auc["none"] - auc[b]) for b in ("none", *BLOCKS)], "block string, auc double, delta double")


def feature_importance_summary(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Mean per-fold feature importance of the target-encoded fold models; the top twenty."""
    design = binary_design(spark, root)
    _, models = oof_scores(design, "target_enc")
    names = [n for n, _ in variant_inputs("target_enc", 0)]
    rows = [(n, f, float(v)) for f, m in enumerate(models) for n, v in zip(names, m.importances())]
    per_fold = spark.createDataFrame(rows, "feature string, fold int, importance double")
    mean = per_fold.groupBy("feature").agg(F.avg("importance").alias("importance"), F.stddev_pop("importance").alias("fold_std"))
    # One row per model input (a few dozen): a single ordered window is fine.
    ranked = mean.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))))
    return ranked.filter(F.col("rank") <= top).select(F.lit("gbdt_te").alias("model"), "feature", "importance", "fold_std",
                                                      F.col("rank").cast("int"))
