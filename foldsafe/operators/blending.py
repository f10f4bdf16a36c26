"""Blends, prior-corrected decisions, decision-rule grids and blend-weight optimisation.

Grids of candidate settings (prior strengths, biases, blend weights) are evaluated in one pass:
each row is expanded by the fixed candidate list inside its own task and reduced straight to
confusion counts per candidate, which combine map-side, so the shuffle carries candidates x cells,
never rows x candidates. Balanced accuracy is then computed from integer counts in a fixed class
order, so equal decisions give bit-identical scores and "first best" choices are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_sum(cols: Sequence[Column], weights: Sequence[float]) -> Column:
    """``w1*c1 + w2*c2 + ...`` evaluated left to right."""
    out = None
    for c, w in zip(cols, weights):
        term = F.lit(float(w)) * c
        out = term if out is None else out + term
    return out


def normalise(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    return [float(w) / total for w in weights]


def logit(x: Column, eps: float = 1e-7) -> Column:
    """Log-odds of a clipped probability; NULL and NaN stay, which clipping would turn into the upper limit."""
    p = F.least(F.greatest(x, F.lit(eps)), F.lit(1 - eps))
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.log(p / (1 - p)))


def sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def log_probs(proba: Column, floor: float = 1e-12) -> Column:
    """Elementwise ``ln(max(p, floor))``."""
    return F.transform(proba, lambda p: F.log(F.greatest(p, F.lit(floor))))


def corrected_scores(proba: Column, log_priors: Column, alpha: Column | float, bias: Sequence[float] | Column | None = None) -> Column:
    """``ln(max(p_k, 1e-12)) - alpha * ln(prior_k) + bias_k`` per class."""
    a = F.lit(float(alpha)) if isinstance(alpha, (int, float)) else alpha
    base = F.zip_with(log_probs(proba), log_priors, lambda lp, lq: lp - a * lq)
    if bias is None:
        return base
    b = bias if isinstance(bias, Column) else F.array(*[F.lit(float(x)) for x in bias])
    return F.zip_with(base, b, lambda s, x: s + x)


def argmax_index(scores: Column) -> Column:
    """0-based index of the largest score, the lowest index on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def class_counts(df: DataFrame, y_idx: str, pred_idx: str, k: int, by: Sequence[str]) -> DataFrame:
    """Per group: support ``n_j``, true positives ``tp_j`` and predictions ``p_j`` for classes 0..k-1."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for j in range(k):
        aggs += [
            F.count_if(F.col(y_idx) == j).alias(f"n_{j}"),
            F.count_if((F.col(y_idx) == j) & (F.col(pred_idx) == j)).alias(f"tp_{j}"),
            F.count_if(F.col(pred_idx) == j).alias(f"p_{j}"),
        ]
    return df.groupBy(*by).agg(*aggs)


def balanced_accuracy_col(k: int) -> Column:
    """Mean recall over k classes from ``class_counts`` columns; an absent class counts 0."""
    out = None
    for j in range(k):
        r = F.when(F.col(f"n_{j}") > 0, F.col(f"tp_{j}") / F.col(f"n_{j}")).otherwise(F.lit(0.0))
        out = r if out is None else out + r
    return out / F.lit(float(k))


def class_scores(counts: DataFrame, k: int) -> DataFrame:
    """Balanced accuracy, accuracy, macro and support-weighted F1 (labels: union of true and
    predicted, 0/0 counted 0), all in a fixed class order."""
    present = [(F.col(f"n_{j}") + F.col(f"p_{j}")) > 0 for j in range(k)]
    f1 = [F.when(present[j], 2 * F.col(f"tp_{j}") / (F.col(f"n_{j}") + F.col(f"p_{j}"))).otherwise(F.lit(0.0)) for j in range(k)]
    n_present = None
    macro = None
    weighted = None
    tp = None
    for j in range(k):
        c = present[j].cast("int")
        n_present = c if n_present is None else n_present + c
        macro = f1[j] if macro is None else macro + f1[j]
        wj = F.col(f"n_{j}") * f1[j]
        weighted = wj if weighted is None else weighted + wj
        tp = F.col(f"tp_{j}") if tp is None else tp + F.col(f"tp_{j}")
    return counts.withColumn("balanced_accuracy", balanced_accuracy_col(k)).withColumn(
        "accuracy", tp / F.col("rows")
    ).withColumn("macro_f1", macro / n_present).withColumn("weighted_f1", weighted / F.col("rows"))


def first_best(df: DataFrame, by: Sequence[str], order: Sequence[Column], flag: str = "best") -> DataFrame:
    """Flag the first row of each group in ``order`` (the grid tables here are small)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(flag, F.row_number().over(w) == 1)


def grid_decisions(df: DataFrame, grid: Sequence[dict], score_fn, y_idx: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Class counts of each candidate's decisions. ``score_fn(candidate_struct)`` returns the class
    score array for a row; candidates are a fixed literal list, expanded inside each task."""
    keys = list(grid[0].keys())
    cand = F.array(*[F.struct(F.lit(i).alias("cand"), *[F.lit(float(g[c])).alias(c) for c in keys]) for i, g in enumerate(grid)])
    exp = df.select("*", F.explode(cand).alias("_g"))
    dec = exp.select(*by, y_idx, "_g.*", argmax_index(score_fn(F.col("_g"))).alias("_pred"))
    return class_counts(dec, y_idx, "_pred", k, list(by) + ["cand", *keys])


def optimize_simplex_weights(rows: DataFrame, prob_cols: Sequence[str], weight_col: str, max_iter: int = 60,
                             floor: float = 1e-12, tol: float = 1e-13) -> tuple[list[float], float]:
    """Weights w >= 0, sum 1, minimising the weighted mean of ``-ln(max(sum_m w_m p_m, floor))``.

    Projected Newton with an active set: each iteration runs one aggregate for the objective,
    gradient and Hessian at w and one for a backtracking line search at a ladder of step sizes, so
    the data are scanned a few dozen times at most and the driver only sees M x M numbers.
    """
    m = len(prob_cols)
    data = rows.select(weight_col, *prob_cols).persist()
    total_w = data.agg(F.sum(weight_col)).first()[0]
    w = np.full(m, 1.0 / m)
    steps = [0.5**i for i in range(0, 30)]

    def mix(wv) -> Column:
        return weighted_sum([F.col(c) for c in prob_cols], wv)

    def objective_terms(wv) -> Column:
        return -F.log(F.greatest(mix(wv), F.lit(floor)))

    active: set[int] = set()
    f_cur = None
    for _ in range(max_iter):
        p = F.greatest(mix(w), F.lit(floor))
        aggs = [F.sum(F.col(weight_col) * -F.log(p)).alias("f")]
        aggs += [F.sum(F.col(weight_col) * F.col(c) / p).alias(f"g{i}") for i, c in enumerate(prob_cols)]
        aggs += [F.sum(F.col(weight_col) * F.col(a) * F.col(b) / (p * p)).alias(f"h{i}_{j}")
                 for i, a in enumerate(prob_cols) for j, b in enumerate(prob_cols) if j >= i]
        r = data.agg(*aggs).first().asDict()
        f_cur = r["f"] / total_w
        g = -np.array([r[f"g{i}"] for i in range(m)]) / total_w
        h = np.zeros((m, m))
        for i in range(m):
            for j in range(i, m):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"] / total_w
        active = {i for i in range(m) if w[i] <= 0.0}
        d = np.zeros(m)
        for _inner in range(m + 1):
            free = [i for i in range(m) if i not in active]
            kkt = np.zeros((len(free) + 1, len(free) + 1))
            kkt[: len(free), : len(free)] = h[np.ix_(free, free)] + 1e-12 * np.eye(len(free))
            kkt[: len(free), -1] = 1.0
            kkt[-1, : len(free)] = 1.0
            rhs = np.concatenate([-g[free], [0.0]])
            sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
            lam = sol[-1]
            release = [i for i in active if g[i] + lam < -1e-15]
            d = np.zeros(m)
            d[free] = sol[:-1]
            if not release:
                break
            active -= set(release[:1])
        decrement = -float(g @ d)
        if decrement < tol:
            break
        neg = d < 0
        t_max = min(1.0, float(np.min(w[neg] / -d[neg]))) if neg.any() else 1.0
        trial = [np.clip(w + t_max * s * d, 0.0, None) for s in steps]
        trial = [t / t.sum() for t in trial]
        fs = data.agg(*[F.sum(F.col(weight_col) * objective_terms(t)).alias(f"t{i}") for i, t in enumerate(trial)]).first()
        vals = [fs[f"t{i}"] / total_w for i in range(len(trial))]
        best = int(np.argmin(vals))
        if vals[best] >= f_cur - 1e-16:
            break
        w = trial[best]
        w[w < 1e-15] = 0.0
        w = w / w.sum()
    data.unpersist()
    return [float(x) for x in w], float(f_cur)
