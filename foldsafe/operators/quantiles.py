"""Exact, interpolated quantiles computed from ranks instead of one in-memory buffer per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregate buffer. Here the
values are first counted per distinct value, then the bucketed running count of ``ordering`` gives
each value's rank range, and the values at the two ranks around ``p * (n - 1)`` are picked with a
filter-free conditional aggregate. The interpolation is the linear one of NumPy and DuckDB's
``quantile_cont``.

Fold-local fits (quantiles over all training rows *outside* a fold) reuse the same counts: each
distinct value's count per fold is fanned out to the k fitting groups it belongs to, which grows the
small count table by k, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import exclusive_running


def _cols(xs) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs or [])


def quantiles_from_counts(counts: DataFrame, by: Sequence[str], value: str, count_col: str, probs: Sequence[float],
                          prefix: str = "q") -> DataFrame:
    """``counts`` is unique on ``(by, value)``; returns ``by..., n, <prefix>0, <prefix>1, ...``."""
    by = _cols(by)
    run = exclusive_running(counts, by, value, [count_col])
    lo_c, hi_c = F.col(f"{count_col}_below"), F.col(f"{count_col}_below") + F.col(count_col)
    n = F.col(f"{count_col}_total")
    aggs = [F.max(n).alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (n - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((lo >= lo_c) & (lo < hi_c), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((hi >= lo_c) & (hi < hi_c), F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{i}"))
    agg = run.groupBy(*by).agg(*aggs)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"{prefix}{i}")
        for i in range(len(probs))
    ]
    return agg.select(*by, "n", *outs)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """Interpolated quantiles of non-NULL, non-NaN ``value`` per group."""
    by = _cols(by)
    clean = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    counts = clean.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    return quantiles_from_counts(counts, by, value, "_c", probs, prefix)


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot numeric columns to ``(keep..., column, value)``, dropping NULL and NaN."""
    stacked = df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])).alias("_kv"),
    ).select(*keep, "_kv.*")
    return stacked.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


ALL_ROWS = -1


def fold_excluded_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], fold_col: str, folds: Sequence[int],
                            prefix: str = "q", fit_group: str = "fit_fold") -> DataFrame:
    """Per column and fitting group: quantiles over rows outside fold f (``fit_fold = f``) and over
    all rows with a fold in ``folds`` (``fit_fold = -1``). Returns ``fit_fold, column, n, q...``."""
    long = long_values(df.filter(F.col(fold_col).isin(list(folds))), cols, keep=[fold_col])
    counts = long.groupBy("column", fold_col, "value").agg(F.count(F.lit(1)).alias("_c"))
    groups = F.array(*[F.lit(f) for f in folds], F.lit(ALL_ROWS))
    fanned = counts.select("column", "value", "_c", fold_col, F.explode(groups).alias(fit_group)).filter(
        F.col(fit_group) != F.col(fold_col)
    )
    regrouped = fanned.groupBy(fit_group, "column", "value").agg(F.sum("_c").alias("_c"))
    return quantiles_from_counts(regrouped, [fit_group, "column"], "value", "_c", probs, prefix)
