"""Model-based imputation of the binary task's numeric features, fitted inside folds.

For every DOUBLE feature c and fold f, a ridge-stabilised linear regression fitted on the other
folds' rows where c is present predicts c from the other features (each given as its value with
NULL read as 0, plus a missing indicator). The fit needs only the normal equations, and these are
sums: one aggregation gives per (fold, feature) the sums of products of the inputs, so each fold's
system is the sum of the other folds' sums. The systems are tiny (17 unknowns) and are solved on
the driver; the coefficients then enter the plan as constants, and every row is imputed by plain
column expressions. Imputed values are clipped to the column's range on the fitting rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import USAGE_NUMERIC, load
from .survey import _training_folds

FOLDS = 5
RIDGE = 1e-6


def _inputs(target: str, cols) -> list[Column]:
    others = [c for c in cols if c != target]
    return [F.lit(1.0)] + [F.coalesce(F.col(c), F.lit(0.0)) for c in others] + [F.col(c).isNull().cast("double") for c in others]


def impute_by_model(spark: SparkSession, root: str, cols=USAGE_NUMERIC, k: int = FOLDS) -> DataFrame:
    """Every training row with each missing numeric value replaced by its fold-local regression
    prediction; present values are kept."""
    rows = load(spark, root, "usage_train", nan_as_null=True).select("id", *cols).join(_training_folds(spark, root), "id")
    p = 1 + 2 * (len(cols) - 1)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    long = rows.select("fold", F.explode(F.array(*[
        F.struct(F.lit(c).alias("target"), F.col(c).alias("y"), F.array(*_inputs(c, cols)).alias("x")) for c in cols
    ])).alias("_t")).select("fold", "_t.*").filter(F.col("y").isNotNull())
    x = lambda i: F.col("x")[i]
    stats = long.groupBy("fold", "target").agg(
        F.array(*[F.sum(x(i) * x(j)) for i, j in pairs]).alias("xtx"),
        F.array(*[F.sum(x(i) * F.col("y")) for i in range(p)]).alias("xty"),
        F.min("y").alias("lo"), F.max("y").alias("hi"),
    ).collect()
    # One small row per (fold, feature): the driver solves the other-folds system of each.
    by = {(r["fold"], r["target"]): r for r in stats}
    coef, lo, hi = {}, {}, {}
    for c in cols:
        for f in range(k):
            parts = [by[(g, c)] for g in range(k) if g != f and (g, c) in by]
            a, b = np.zeros((p, p)), np.zeros(p)
            for r in parts:
                for (i, j), v in zip(pairs, r["xtx"]):
                    a[i, j] += v or 0.0
                    if i != j:
                        a[j, i] += v or 0.0
                b += np.array([v or 0.0 for v in r["xty"]])
            a += RIDGE * max(np.trace(a), 1.0) * np.eye(p)
            coef[(f, c)] = np.linalg.solve(a, b).tolist() if parts else [0.0] * p
            lo[(f, c)] = min((r["lo"] for r in parts), default=0.0)
            hi[(f, c)] = max((r["hi"] for r in parts), default=0.0)
    out = []
    for c in cols:
        table = F.array(*[F.array(*[F.lit(float(v)) for v in coef[(f, c)]]) for f in range(k)])
        beta = F.element_at(table, F.col("fold") + 1)
        pred = F.aggregate(F.zip_with(beta, F.array(*_inputs(c, cols)), lambda b_, x_: b_ * x_), F.lit(0.0), lambda a_, v: a_ + v)
        lo_c = F.element_at(F.array(*[F.lit(float(lo[(f, c)])) for f in range(k)]), F.col("fold") + 1)
        hi_c = F.element_at(F.array(*[F.lit(float(hi[(f, c)])) for f in range(k)]), F.col("fold") + 1)
        out.append(F.coalesce(F.col(c), F.least(F.greatest(pred, lo_c), hi_c)).alias(c))
    return rows.select("id", *out)
