"""Fitted transforms: learn a small state table from fitting rows, then join it to apply rows.

NULL is a category value of its own (null-safe joins), values compare exactly as stored, and an
unseen value gets the documented fallback. Fold-local fits never loop over folds: rows are counted
once per (value, fold[, inner fold]) cell, and each fold's fitting statistics are the grand total
minus the excluded cells. All columns are fitted in one aggregate, and rows pick their encodings from
the fitted table where they are, unless it is too large to send to them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import missing_cell
from ..session import checkpoint_root
from .joins import join_on, with_constants
from .quantiles import exact_quantiles, fold_excluded_quantiles, ALL_ROWS

# A fitted table of at most this size is sent to every executor.
LOOKUP_BYTES = 8 << 20


# ---------------------------------------------------------------- frequency and target means
def _as_text(df: DataFrame, col: str) -> Column:
    """A value as text, so that columns of any type share one fitted table; 0.0 and -0.0 are one value."""
    return (F.col(col) + 0.0 if dict(df.dtypes)[col] in ("float", "double") else F.col(col)).cast("string")


def _by_value(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and column, ``(_col, _val, keep...)``, to fit all columns in one aggregate."""
    cells = F.array(*[F.struct(F.lit(c).alias("_col"), _as_text(df, c).alias("_val")) for c in cols])
    return df.select(*keep, F.explode(cells).alias("_cell")).select("_cell.*", *keep)


def _look_up(df: DataFrame, fitted: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_of_<col>``: what ``fitted``, keyed by ``(_col, _val)``, holds for the column's value; NULL for an unseen value.

    A category can hold a third of all rows, so rows must not move by category. The fitted table is computed
    first; each column's part goes to the rows if it takes at most ``LOOKUP_BYTES``, and only a larger part,
    which has many values, is joined by a shuffle.
    """
    checkpoint_root(df.sparkSession)
    fitted = fitted.checkpoint()
    taken = F.sum(F.octet_length(F.to_json(F.struct(*fitted.columns)))).alias("taken")
    sizes = {row["_col"]: row["taken"] for row in fitted.groupBy("_col").agg(taken).collect()}  # one row a column
    for c in cols:
        part = fitted.filter(F.col("_col") == c).select(
            F.col("_val").alias("_seen"), F.struct(*[x for x in fitted.columns if x not in ("_col", "_val")]).alias(f"_of_{c}"))
        part = F.broadcast(part) if sizes.get(c, 0) <= LOOKUP_BYTES else part
        df = df.join(part, _as_text(df, c).eqNullSafe(F.col("_seen")), "left").drop("_seen")
    return df


def frequency_encode(fit: DataFrame, apply: DataFrame, cols: Sequence[str], suffix: str = "_freq",
                     null_as_key: bool = True) -> DataFrame:
    """Share of fitting rows holding each exact value; unseen values get 0.

    Default: NULL is a value and the denominator is all fitting rows. Otherwise NULL gets 0 and
    the denominator counts non-NULL rows.
    """
    counts = _by_value(fit, cols).groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("n"))
    if not null_as_key:
        counts = counts.filter("_val IS NOT NULL")
    total = fit.agg(F.count(F.lit(1)).alias("_all"), *[F.count(c).alias(f"_nn_{c}") for c in cols])
    out = with_constants(_look_up(apply, counts, cols), total)
    for c in cols:
        share = F.col(f"_of_{c}")["n"] / (F.col("_all") if null_as_key else F.col(f"_nn_{c}"))
        out = out.withColumn(f"{c}{suffix}", F.coalesce(share, F.lit(0.0)))
    return out.drop("_all", *[f"{name}_{c}" for c in cols for name in ("_nn", "_of")])


def target_encode(fit: DataFrame, apply: DataFrame, cols: Sequence[str], y: str, m: float = 20.0,
                  suffix: str = "_te", null_as_key: bool = True) -> DataFrame:
    """``(sum y + m * prior) / (n + m)`` per exact value; unseen values get the prior.

    ``m = 0`` is the plain mean with unseen values NULL.
    """
    stats = _by_value(fit.withColumn("_y", F.col(y).cast("double")), cols, ["_y"]).groupBy("_col", "_val").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"))
    if not null_as_key:
        stats = stats.filter("_val IS NOT NULL")
    out = with_constants(_look_up(apply, stats, cols), fit.agg(F.avg(F.col(y).cast("double")).alias("_prior")))
    for c in cols:
        n, s = F.coalesce(F.col(f"_of_{c}")["n"], F.lit(0)), F.coalesce(F.col(f"_of_{c}")["s"], F.lit(0.0))
        enc = F.when(n > 0, s / n) if m == 0 else (s + F.lit(float(m)) * F.col("_prior")) / (n + F.lit(float(m)))
        out = out.withColumn(f"{c}{suffix}", enc)
    return out.drop("_prior", *[f"_of_{c}" for c in cols])


# ---------------------------------------------------------------- cross-fitting
def _fold_cells(dev: DataFrame, keys: Sequence[str], ys: Sequence[str], fold_col: str, inner_col: str | None,
                k: int, kin: int) -> DataFrame:
    """Per key: total, per-fold, per-inner-fold and per-cell sums of n, y and y^2."""
    cell_keys = [fold_col] + ([inner_col] if inner_col else [])
    stats = [F.count(F.lit(1)).alias("n")]
    for y in ys:
        stats += [F.sum(F.col(y).cast("double")).alias(f"s_{y}"), F.sum(F.pow(F.col(y).cast("double"), 2)).alias(f"q_{y}")]
    cells = dev.groupBy(*keys, *cell_keys).agg(*stats)
    names = ["n"] + [f"{p}_{y}" for y in ys for p in ("s", "q")]
    aggs = []
    for x in names:
        aggs.append(F.sum(x).alias(f"A_{x}"))
        aggs.append(F.array(*[F.coalesce(F.sum(F.when(F.col(fold_col) == f, F.col(x))), F.lit(0)) for f in range(k)]).alias(f"F_{x}"))
        if inner_col:
            aggs.append(F.array(*[F.coalesce(F.sum(F.when(F.col(inner_col) == i, F.col(x))), F.lit(0)) for i in range(kin)]).alias(f"I_{x}"))
            aggs.append(F.array(*[F.coalesce(F.sum(F.when((F.col(fold_col) == f) & (F.col(inner_col) == i), F.col(x))), F.lit(0))
                                  for f in range(k) for i in range(kin)]).alias(f"C_{x}"))
    return cells.groupBy(*keys).agg(*aggs)


def _fitting_sum(prefix: str, x: str, f: Column, inner: Column | None, kin: int) -> Column:
    """Sum of statistic x over the rows outside outer fold f and, if given, outside the inner fold."""
    total = F.coalesce(F.col(f"{prefix}A_{x}"), F.lit(0)) - F.coalesce(F.element_at(F.col(f"{prefix}F_{x}"), f + 1), F.lit(0))
    if inner is None:
        return total
    return total - (F.coalesce(F.element_at(F.col(f"{prefix}I_{x}"), inner + 1), F.lit(0)) - F.coalesce(
        F.element_at(F.col(f"{prefix}C_{x}"), f * kin + inner + 1), F.lit(0)))


def _fold_encoding(y: str, method: str, m: float, f: Column, inner: Column | None, kin: int) -> Column:
    """The encoding of a value for outer fold f, from its own sums and those of all rows (prefix ``G``)."""
    n, s, q = (_fitting_sum("", x, f, inner, kin) for x in ("n", f"s_{y}", f"q_{y}"))
    if method == "smoothed":
        prior = F.try_divide(_fitting_sum("G", f"s_{y}", f, None, kin), _fitting_sum("G", "n", f, None, kin))
        return (s + F.lit(float(m)) * prior) / (n + F.lit(float(m)))
    fit_n, fit_s, fit_q = (_fitting_sum("G", x, f, inner, kin) for x in ("n", f"s_{y}", f"q_{y}"))
    mean_fit, mean_s = F.try_divide(fit_s, fit_n), F.try_divide(s, n)
    s2 = F.try_divide(fit_q, fit_n) - mean_fit * mean_fit
    s2_s = F.try_divide(q, n) - mean_s * mean_s
    lam = F.try_divide(n * s2, n * s2 + s2_s)
    return F.when((n > 0) & lam.isNotNull(), lam * mean_s + (1 - lam) * mean_fit).otherwise(mean_fit)


def cross_fit_encode(
    rows: DataFrame,
    cols: Sequence[str],
    ys: Sequence[str],
    fold_col: str,
    k: int,
    method: str = "smoothed",
    inner_col: str | None = None,
    kin: int = 5,
    m: float = 20.0,
    suffix: str = "_te",
    share_suffix: str | None = None,
) -> DataFrame:
    """Fold-local target encodings for every row and every outer fold f in 0..k-1.

    Development rows are rows with ``fold_col`` in 0..k-1 and non-NULL targets; other rows (holdout,
    test) never contribute. For outer fold f the outer-training rows T are development rows outside
    f. A row of T with an inner fold i is encoded from T minus inner fold i; every other row from all
    of T. Adds one array column per (column, target) holding the k encodings, indexed by f.

    ``smoothed``: ``(sum y + m * prior) / (n + m)`` with prior the mean over T.
    ``bayes``: ``l * mean_S + (1 - l) * mean_fit`` with ``l = n s2 / (n s2 + s2_S)`` (population
    variances; ``mean_fit``, ``s2`` over the fitting rows); undefined l or unseen values give mean_fit.

    With ``share_suffix``, each column also gets an array of its value's share of T; unseen values get 0.

    The encodings of a value are computed once per outer and inner fold; a row only picks its own.
    """
    dev_cond = F.col(fold_col).isin(list(range(k)))
    for y in ys:
        dev_cond = dev_cond & F.col(y).isNotNull()
    dev = rows.filter(dev_cond)
    keep = list(dict.fromkeys([fold_col, *([inner_col] if inner_col else []), *ys]))
    cells = _fold_cells(_by_value(dev, cols, keep), ["_col", "_val"], ys, fold_col, inner_col, k, kin)
    glob = _fold_cells(dev, [], ys, fold_col, inner_col, k, kin)
    glob = glob.select(*[F.col(c).alias(f"G{c}") for c in glob.columns])
    numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    encodings = []
    for y in ys:
        one = lambda f, i=None, y=y: _fold_encoding(y, method, m, f, i, kin)
        encodings.append(F.transform(numbers(k), lambda f: one(f)).alias(f"all_{y}"))
        if inner_col:
            encodings.append(F.flatten(F.transform(numbers(k), lambda f: F.transform(numbers(kin), lambda i: one(f, i)))).alias(f"own_{y}"))
    if share_suffix:
        share = lambda f: F.try_divide(_fitting_sum("", "n", f, None, kin), _fitting_sum("G", "n", f, None, kin))
        encodings.append(F.transform(numbers(k), lambda f: share(f)).alias("share"))
    unseen = glob.select("*", *[F.lit(None).cast(cells.schema[c].dataType).alias(c) for c in cells.columns if c not in ("_col", "_val")])
    out = _look_up(rows, with_constants(cells, glob).select("_col", "_val", *encodings), cols)
    out = with_constants(out, unseen.select(F.struct(*encodings).alias("_unseen")))
    for c in cols:
        found = F.coalesce(F.col(f"_of_{c}"), F.col("_unseen"))
        if share_suffix:
            out = out.withColumn(f"{c}{share_suffix}", found["share"])
        for y in ys:
            if inner_col:
                trains = lambda f: F.coalesce(dev_cond, F.lit(False)) & (F.col(fold_col) != f)
                picked = lambda f, y=y: F.when(trains(f), F.element_at(found[f"own_{y}"], (f * kin + F.col(inner_col) + 1).cast("int"))).otherwise(
                    F.element_at(found[f"all_{y}"], f + 1))
                value = F.transform(numbers(k), lambda f: picked(f))
            else:
                value = found[f"all_{y}"]
            out = out.withColumn(f"{c}{suffix}" if len(ys) == 1 else f"{c}_{y}{suffix}", value)
    return out.drop("_unseen", *[f"_of_{c}" for c in cols])


def fold_local_encodings(rows: DataFrame, cols: Sequence[str], k: int, kin: int = 5, m: float = 20.0, label: str = "label",
                         suffix: str = "") -> DataFrame:
    """Per-fold arrays of frequency shares and cross-fitted smoothed target means of every column.

    For outer fold f the fitting rows T are development rows outside f. ``{c}_freq[f]`` is the
    value's share of T (unseen values 0). ``{c}_te[f]`` is ``(s + m * prior) / (n + m)`` with
    ``prior`` the label mean of T and (n, s) the value's count and label sum over T, except that a
    row of T leaves out its own inner fold (``_inner``) of T.
    """
    return cross_fit_encode(rows, cols, [label], "fold", k, inner_col="_inner", kin=kin, m=m, suffix=f"{suffix}_te", share_suffix=f"{suffix}_freq")


# ---------------------------------------------------------------- fold-local numeric fits
def fold_medians(rows: DataFrame, cols: Sequence[str], fold_col: str, folds: Sequence[int]) -> DataFrame:
    """``(fit_fold, column, median)`` over rows outside each fold, and over all (``fit_fold = -1``)."""
    q = fold_excluded_quantiles(rows, cols, [0.5], fold_col, folds)
    return q.select("fit_fold", "column", F.col("q0").alias("median"))


def impute_median_by_fold(rows: DataFrame, cols: Sequence[str], fold_col: str, folds: Sequence[int]) -> DataFrame:
    """Fill NULL/NaN of a row in fold f with the median of rows outside f; rows with no fold in
    ``folds`` use the median of all fold rows. A median of no values leaves NULL."""
    med = fold_medians(rows, cols, fold_col, folds)
    wide = med.groupBy("fit_fold").pivot("column", list(cols)).agg(F.first("median"))
    wide = wide.select("fit_fold", *[F.col(c).alias(f"_med_{c}") for c in cols])
    keyed = rows.withColumn("_fit", F.when(F.col(fold_col).isin(list(folds)), F.col(fold_col)).otherwise(F.lit(ALL_ROWS)))
    joined = keyed.join(F.broadcast(wide), keyed["_fit"] == wide["fit_fold"], "left")
    filled = [
        F.when(missing_cell(rows, c), F.col(f"_med_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in rows.columns
    ]
    return joined.select(*filled)


def fold_moments(rows: DataFrame, cols: Sequence[str], fold_col: str, folds: Sequence[int]) -> DataFrame:
    """Per fitting fold (rows outside f) and column: count, mean and sample std, from fold sums."""
    sums = rows.filter(F.col(fold_col).isin(list(folds))).groupBy(fold_col).agg(
        *[agg for c in cols for agg in (F.count(c).alias(f"n_{c}"), F.sum(c).alias(f"s_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q_{c}"))]
    )
    # Each fold's sums count towards every other fold's fit.
    joined = sums.select("*", F.explode(F.array(*[F.lit(int(f)) for f in folds])).alias("fit_fold")).filter(
        F.col(fold_col) != F.col("fit_fold"))
    agg = joined.groupBy("fit_fold").agg(*[F.sum(x).alias(x) for c in cols for x in (f"n_{c}", f"s_{c}", f"q_{c}")])
    outs = []
    for c in cols:
        n, s, q = F.col(f"n_{c}"), F.col(f"s_{c}"), F.col(f"q_{c}")
        mean = s / n
        var = F.when(n > 1, (q - n * mean * mean) / (n - 1))
        outs += [mean.alias(f"mean_{c}"), F.sqrt(F.greatest(var, F.lit(0.0))).alias(f"sd_{c}")]
    return agg.select("fit_fold", *outs)


def sigma_clip_by_fold(rows: DataFrame, cols: Sequence[str], fold_col: str, folds: Sequence[int], width: float = 3.0) -> DataFrame:
    """Clip each value to the fitting rows' mean +- width sample standard deviations."""
    mom = fold_moments(rows, cols, fold_col, folds)
    joined = rows.join(F.broadcast(mom), rows[fold_col] == mom["fit_fold"], "left")
    out = []
    for c in rows.columns:
        if c in cols:
            lo = F.col(f"mean_{c}") - F.lit(width) * F.col(f"sd_{c}")
            hi = F.col(f"mean_{c}") + F.lit(width) * F.col(f"sd_{c}")
            x = F.col(c)
            clipped = F.when(x.isNull() | lo.isNull(), x).otherwise(F.least(F.greatest(x, lo), hi))
            out.append(clipped.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# Coefficients of Acklam's rational approximation to the standard normal quantile
# (relative error below 1.2e-9), in the published order a1..a6, b1..b5, c1..c6, d1..d4.
_NQ_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_NQ_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
_NQ_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_NQ_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
_NQ_LOW = 0.02425


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(u: Column) -> Column:
    """Standard normal quantile of u in (0, 1) as a Spark expression (Acklam's approximation)."""
    q_low = F.sqrt(-2 * F.log(u))
    low = _poly(_NQ_C, q_low) / (_poly(_NQ_D, q_low) * q_low + 1)
    q_high = F.sqrt(-2 * F.log(1 - u))
    high = -_poly(_NQ_C, q_high) / (_poly(_NQ_D, q_high) * q_high + 1)
    q = u - 0.5
    r = q * q
    mid = _poly(_NQ_A, r) * q / (_poly(_NQ_B, r) * r + 1)
    return F.when(u < _NQ_LOW, low).when(u > 1 - _NQ_LOW, high).otherwise(mid)


def normal_quantile_py(u: float) -> float:
    """The same approximation in plain Python, for tests."""
    def poly(cs, x):
        out = cs[0]
        for c in cs[1:]:
            out = out * x + c
        return out
    if u < _NQ_LOW:
        q = math.sqrt(-2 * math.log(u))
        return poly(_NQ_C, q) / (poly(_NQ_D, q) * q + 1)
    if u > 1 - _NQ_LOW:
        q = math.sqrt(-2 * math.log(1 - u))
        return -poly(_NQ_C, q) / (poly(_NQ_D, q) * q + 1)
    q = u - 0.5
    r = q * q
    return poly(_NQ_A, r) * q / (poly(_NQ_B, r) * r + 1)


def quantile_transform_by_fold(rows: DataFrame, id_col: str, cols: Sequence[str], fold_col: str, folds: Sequence[int],
                               eps: float = 1e-7) -> DataFrame:
    """Per row and column: ``u`` = (other-fold values below x + half of those equal) / other-fold
    count, clipped to [eps, 1-eps], and its normal score ``g``. Computed from per-(value, fold)
    counts with running totals, so no row is compared with another row."""
    from .ordering import exclusive_running

    k = len(folds)
    out = rows.select(id_col, fold_col, *cols)
    for c in cols:
        vals = rows.filter(F.col(c).isNotNull() & ~F.isnan(c) & F.col(fold_col).isin(list(folds)))
        counts = vals.groupBy(F.col(c).alias("_v")).agg(
            *[F.sum(F.when(F.col(fold_col) == f, 1).otherwise(0)).alias(f"_c{j}") for j, f in enumerate(folds)]
        )
        run = exclusive_running(counts, [], "_v", [f"_c{j}" for j in range(k)])
        run = run.select("_v", *[F.col(x) for j in range(k) for x in (f"_c{j}", f"_c{j}_below", f"_c{j}_total")])
        joined = out.join(run, out[c] == run["_v"], "left")
        own = {f: j for j, f in enumerate(folds)}

        def other(name: str) -> Column:
            total = sum((F.coalesce(F.col(f"_c{j}{name}"), F.lit(0)) for j in range(k)), F.lit(0))
            mine = F.lit(0)
            for f, j in own.items():
                mine = F.when(F.col(fold_col) == f, F.coalesce(F.col(f"_c{j}{name}"), F.lit(0))).otherwise(mine)
            return total - mine

        below, equal, count = other("_below"), other(""), other("_total")
        u = (below + equal / F.lit(2.0)) / count
        u = F.least(F.greatest(u, F.lit(eps)), F.lit(1 - eps))
        out = joined.withColumn(f"{c}_u", F.when(F.col(c).isNotNull(), u)).drop(*run.columns)
        out = out.withColumn(f"{c}_g", normal_quantile(F.col(f"{c}_u")))
    return out.select(id_col, *[x for c in cols for x in (f"{c}_u", f"{c}_g")])


# ---------------------------------------------------------------- vocabularies and bins
def sorted_codes(values: DataFrame, feature_col: str, value_col: str, start: int = 1) -> DataFrame:
    """Codes ``start, start+1, ...`` for distinct non-NULL values sorted by code point, per feature."""
    w = Window.partitionBy(feature_col).orderBy(F.col(value_col))
    d = values.filter(F.col(value_col).isNotNull()).distinct()
    return d.withColumn("code", (F.row_number().over(w) + (start - 1)).cast("int"))


def long_categories(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot string columns to ``(keep..., feature, value)``; NULL values are kept."""
    return df.select(
        *keep, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv")
    ).select(*keep, "_kv.*")


def shared_vocabulary(tables: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """One label-free vocabulary over all tables: ``feature, value, code, cardinality``; NULL is code 0."""
    vals = None
    for t in tables:
        lv = long_categories(t, cols).distinct()
        vals = lv if vals is None else vals.unionByName(lv)
    vals = vals.distinct()
    codes = sorted_codes(vals, "feature", "value")
    card = codes.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("cardinality"))
    nulls = vals.select("feature").distinct().select("feature", F.lit(None).cast("string").alias("value"), F.lit(0).alias("code"))
    return codes.unionByName(nulls).join(card, "feature", "left").fillna(0, subset=["cardinality"])


def common_value_codes(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes for values present in both tables (sorted, from 1); everything else is code 0."""
    lv = long_categories(left, cols).filter(F.col("value").isNotNull()).distinct()
    rv = long_categories(right, cols).filter(F.col("value").isNotNull()).distinct()
    return sorted_codes(lv.intersect(rv), "feature", "value")


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], unknown: int = 0, suffix: str = "") -> DataFrame:
    """Each category's code from a ``(feature, value, code)`` table, in its place or in a column with a ``suffix``;
    values without a code, and NULL, become ``unknown``."""
    out = df
    for c in cols:
        m = codes.filter(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(m, out[c] == m[f"_v_{c}"], "left").withColumn(
            f"{c}{suffix}", F.coalesce(F.col(f"_code_{c}"), F.lit(unknown)).cast("int")
        ).drop(f"_v_{c}", f"_code_{c}")
    return out


def quantile_edges(fit: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Interpolated quantile edges with duplicates removed: one row with ``edges`` array."""
    q = exact_quantiles(fit, col, probs)
    return q.select(F.array_sort(F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(len(probs))]))).alias("edges"))


def bin_by_edges(x: Column, edges: Column, right_closed: bool = True) -> Column:
    """Bin number = edges strictly below x (right-closed) or at most x (left-closed); NULL stays."""
    cond = (lambda e: e < x) if right_closed else (lambda e: e <= x)
    return F.when(x.isNotNull() & ~F.isnan(x), F.size(F.filter(edges, cond)))


def robust_scale_stats(fit: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: median, interquartile range and half range, as one small row per column."""
    from .quantiles import long_values

    long = long_values(fit, cols)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    from .quantiles import quantiles_from_counts

    q = quantiles_from_counts(counts, ["column"], "value", "_c", [0.25, 0.5, 0.75])
    rng = long.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    return q.join(rng, "column").select(
        "column", F.col("q1").alias("median"), (F.col("q2") - F.col("q0")).alias("iqr"),
        ((F.col("_max") - F.col("_min")) / 2).alias("half_range"),
    )


def robust_scaled(x: Column, median: Column, iqr: Column, half_range: Column) -> Column:
    """``(x - median) / IQR``, falling back to half the range, then to 0; NULL becomes 0."""
    scale = F.when(iqr > 0, iqr).when(half_range > 0, half_range)
    return F.coalesce(F.when(scale.isNotNull(), (x - median) / scale).otherwise(F.when(x.isNotNull(), F.lit(0.0))), F.lit(0.0))


def class_weight_table(df: DataFrame, label: str, multipliers: Mapping[str, float] | None = None) -> DataFrame:
    """Per class: ``n / (K n_c)`` times an optional factor; mean row weight is 1 with no factors."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    w = Window.partitionBy()
    weight = F.sum("_nc").over(w) / (F.count(F.lit(1)).over(w) * F.col("_nc"))
    if multipliers:
        weight = weight * F.coalesce(
            F.try_element_at(F.create_map(*[x for kv in multipliers.items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))]), F.col(label)),
            F.lit(1.0),
        )
    return counts.select(label, weight.alias("weight"))


def one_hot_long(df: DataFrame, id_col: str, cols: Sequence[str], max_cardinality: int = 8) -> DataFrame:
    """Long indicators ``(id, feature, level, indicator)`` for features with at most
    ``max_cardinality`` distinct non-NULL values; no level is dropped and NULL rows get all zeros."""
    long = long_categories(df, cols, keep=[id_col])
    levels = long.filter(F.col("value").isNotNull()).select("feature", F.col("value").alias("level")).distinct()
    card = levels.groupBy("feature").agg(F.count(F.lit(1)).alias("_card")).filter(F.col("_card") <= max_cardinality)
    small = levels.join(card.select("feature"), "feature")
    # small has at most max_cardinality rows per feature, so broadcasting it is bounded.
    return long.join(F.broadcast(small), "feature").select(
        id_col, "feature", "level", F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("indicator")
    )
