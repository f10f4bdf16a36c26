"""Exact grouped metrics: every function takes ``by`` columns, so one job scores every model,
seed, fold or grid candidate at once.

Ranking metrics (ROC AUC, average precision, Spearman) first collapse rows to counts per distinct
score, then use the bucketed running totals of ``ordering``; classification metrics reduce to
confusion counts, which aggregate map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_on
from .ordering import exclusive_running, rank_normalize, unit_bucket, with_buckets


def _cols(xs) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs or [])


def roc_auc(df: DataFrame, y: str, score: str, by: Sequence[str] = (), bucket: Column | None = None) -> DataFrame:
    """Exact ROC AUC with ties counted half: ``sum_s pos_s (neg_below_s + neg_s / 2) / (P N)``.

    Returns ``by..., rows, positives, auc``; AUC is NULL for a group with one class only. Pairs within a
    bucket of scores are counted there; pairs across buckets follow from the buckets' totals. ``bucket``
    is an expression that never falls as the score rises, such as ``unit_bucket``; without it, bucket
    edges are learned in a pass of their own.
    """
    by = _cols(by)
    counts = df.groupBy(*by, score).agg(
        F.sum(F.col(y).cast("long")).alias("_pos"), F.sum((1 - F.col(y)).cast("long")).alias("_neg")
    )
    before = lambda order, *parts: Window.partitionBy(*by, *parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(before(score, "_bkt")), F.lit(0))
    per_bucket = with_buckets(counts, by, score, bucket=bucket).withColumn("_below", below).groupBy(*by, "_bkt").agg(
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
        F.sum(F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") / F.lit(2.0))).alias("_pairs"))
    agg = per_bucket.withColumn("_off", F.coalesce(F.sum("_n").over(before("_bkt")), F.lit(0))).groupBy(*by).agg(
        F.sum(F.col("_p") + F.col("_n")).alias("rows"), F.sum("_p").alias("positives"), F.sum("_n").alias("_n"),
        F.sum(F.col("_pairs") + F.col("_p").cast("double") * F.col("_off")).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("positives") * F.col("_n")))
    return agg.select(*by, F.col("rows").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def average_precision(df: DataFrame, y: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Average precision: over distinct thresholds (descending), precision times recall gain."""
    by = _cols(by)
    counts = df.groupBy(*by, score).agg(
        F.sum(F.col(y).cast("long")).alias("_pos"), F.count(F.lit(1)).alias("_all")
    ).withColumn("_neg_score", -F.col(score))
    run = exclusive_running(counts, by, "_neg_score", ["_pos", "_all"])
    tp = F.col("_pos_below") + F.col("_pos")
    seen = F.col("_all_below") + F.col("_all")
    term = F.when(F.col("_pos_total") > 0, (tp / seen) * (F.col("_pos") / F.col("_pos_total")))
    return run.groupBy(*by).agg(F.count(F.lit(1)).alias("_k"), F.sum(term).alias("ap"), F.sum("_all").alias("rows"))


def confusion_counts(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts per (by, true, predicted)."""
    return df.groupBy(*_cols(by), y, pred).agg(F.count(F.lit(1)).alias("count"))


def confusion_matrix(df: DataFrame, y: str, pred: str, classes: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """All K x K cells per group, zero-filled, with row share, recall and prevalence of the true class."""
    by = _cols(by)
    spark = df.sparkSession
    counts = confusion_counts(df, y, pred, by)
    # Every (true, predicted) class pair of each group, from a constant array of the class pairs.
    pairs = F.explode(F.array(*[F.struct(F.lit(t).alias(y), F.lit(p).alias(pred)) for t in classes for p in classes]))
    grid = (counts.select(*by).distinct() if by else spark.range(1)).select(*by, pairs.alias("_pair")).select(*by, "_pair.*")
    full = join_on(grid, counts, by + [y, pred], how="left").fillna(0, subset=["count"])
    true_tot = full.groupBy(*by, y).agg(F.sum("count").alias("_true_rows"))
    all_tot = full.groupBy(*by).agg(F.sum("count").alias("_rows"))
    out = join_on(join_on(full, true_tot, by + [y]), all_tot, by)
    diag = full.filter(F.col(y) == F.col(pred)).select(*by, y, F.col("count").alias("_tp"))
    out = join_on(out, diag, by + [y])
    share = F.when(F.col("_true_rows") > 0, F.col("count") / F.col("_true_rows")).otherwise(F.lit(0.0))
    recall = F.when(F.col("_true_rows") > 0, F.col("_tp") / F.col("_true_rows")).otherwise(F.lit(0.0))
    prevalence = F.when(F.col("_rows") > 0, F.col("_true_rows") / F.col("_rows")).otherwise(F.lit(0.0))
    return out.select(*by, y, pred, F.col("count").cast("long"), share.alias("share"), recall.alias("recall"),
                      prevalence.alias("prevalence"))


def per_class_counts(counts: DataFrame, y: str, pred: str, by: Sequence[str] = (), label: str = "_label") -> DataFrame:
    """From confusion counts: per (by, label) support, true positives and predicted count."""
    by = _cols(by)
    true_side = counts.groupBy(*by, F.col(y).alias(label)).agg(
        F.sum("count").alias("support"), F.sum(F.when(F.col(y) == F.col(pred), F.col("count")).otherwise(0)).alias("tp")
    )
    pred_side = counts.groupBy(*by, F.col(pred).alias(label)).agg(F.sum("count").alias("predicted"))
    return join_on(true_side, pred_side, by + [label], how="full").fillna(0, subset=["support", "tp", "predicted"])


def classification_scores(df: DataFrame, y: str, pred: str, by: Sequence[str] = (), classes: Sequence[str] | None = None) -> DataFrame:
    """Rows, balanced accuracy, accuracy, macro F1 and support-weighted F1 per group.

    F1 labels are the union of true and predicted values, 0/0 counting 0; NULL truth is dropped.
    Balanced accuracy averages recall over ``classes`` (absent ones count 0) or, without a list,
    over the classes present in the truth.
    """
    by = _cols(by)
    counts = confusion_counts(df.filter(F.col(y).isNotNull()), y, pred, by)
    pc = per_class_counts(counts, y, pred, by)
    f1 = F.when(F.col("support") + F.col("predicted") > 0, 2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    if classes is not None:
        ba = F.coalesce(F.sum(F.when(F.col("_label").isin(list(classes)), recall)), F.lit(0.0)) / F.lit(float(len(classes)))
    else:
        ba = F.avg(recall)
    return pc.groupBy(*by).agg(
        F.sum("support").cast("long").alias("rows"),
        ba.alias("balanced_accuracy"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(f1).alias("macro_f1"),
        (F.sum(F.col("support") * f1) / F.sum("support")).alias("weighted_f1"),
    )


def balanced_accuracy_from_counts(counts: DataFrame, y: str, pred: str, classes: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Balanced accuracy from confusion counts: mean recall over ``classes``, absent classes 0."""
    by = _cols(by)
    per = counts.groupBy(*by, y).agg(
        F.sum("count").alias("_support"), F.sum(F.when(F.col(y) == F.col(pred), F.col("count")).otherwise(0)).alias("_tp")
    )
    recall = F.when(F.col(y).isin(list(classes)), F.col("_tp") / F.col("_support"))
    return per.groupBy(*by).agg((F.coalesce(F.sum(recall), F.lit(0.0)) / F.lit(float(len(classes)))).alias("balanced_accuracy"))


def argmax_label(proba: str, classes: Sequence[str]) -> Column:
    """Class of the largest probability, the first on ties."""
    idx = F.array_position(F.col(proba), F.array_max(F.col(proba)))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def rmse(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error next to the predict-the-mean baseline (population std of y)."""
    by = _cols(by)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col(y) - F.col(pred), 2))).alias("rmse"),
        F.stddev_pop(y).alias("baseline_rmse"),
    )


def smape_term(y: Column, p: Column) -> Column:
    """``|y-p| / ((|y|+|p|)/2)``; a 0/0 row contributes 0."""
    return F.coalesce(F.try_divide(F.abs(y - p), (F.abs(y) + F.abs(p)) / F.lit(2.0)), F.lit(0.0))


def rmsle_term(y: Column, p: Column) -> Column:
    """Squared difference of ``log1p(max(., 0))`` values."""
    return F.pow(F.log1p(F.greatest(y, F.lit(0.0))) - F.log1p(F.greatest(p, F.lit(0.0))), 2)


def forecast_scores(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, SMAPE (range 0-2) and RMSLE per group."""
    by = _cols(by)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(smape_term(F.col(y), F.col(pred))).alias("smape"),
        F.sqrt(F.avg(rmsle_term(F.col(y), F.col(pred)))).alias("rmsle"),
    )


def fold_summary(fold_scores: DataFrame, metric: str, by: Sequence[str], higher_is_better: bool = True) -> DataFrame:
    """Fold mean, population std, worst fold and ``mean - 0.5 * std`` over folds with a score."""
    by = _cols(by)
    defined = fold_scores.filter(F.col(metric).isNotNull())
    worst = F.min(metric) if higher_is_better else F.max(metric)
    return defined.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg(metric).alias("mean"),
        F.stddev_pop(metric).alias("std"),
        worst.alias("worst"),
    ).withColumn("robust", F.col("mean") - F.lit(0.5) * F.col("std"))


def log_loss_terms(proba: str, y_index: Column, k: int, smoothing: float = 0.0) -> Column:
    """Cross-entropy of one row: clipped at 1e-12, or label-smoothed with clipping at 1e-15."""
    if smoothing == 0.0:
        p_true = F.element_at(F.col(proba), (y_index + 1).cast("int"))
        return -F.log(F.greatest(p_true, F.lit(1e-12)))
    terms = [
        (F.lit(smoothing / k) + F.when(y_index == j, F.lit(1.0 - smoothing)).otherwise(F.lit(0.0)))
        * F.log(F.greatest(F.element_at(F.col(proba), j + 1), F.lit(1e-15)))
        for j in range(k)
    ]
    return -sum(terms[1:], terms[0])


def correlations(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Pearson of two columns of scores, mostly from 0 to 1, and Spearman (Pearson of their average-tie ranks)."""
    by = _cols(by)
    ra = rank_normalize(df, a, by, out="_ra", bucket=unit_bucket(a))
    rb = rank_normalize(ra, b, by, out="_rb", bucket=unit_bucket(b))
    return rb.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.corr(a, b).alias("pearson"), F.corr("_ra", "_rb").alias("spearman")
    )
