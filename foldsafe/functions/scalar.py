"""Row-wise feature functions with no fitted state.

All are built-in Spark expressions, so they stay inside whole-stage code generation and are
pushed through projections by Catalyst. Each takes and returns a DataFrame (or a Column) and
never hard-codes a data set's column names.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import unit_hash

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def missing_cell(df: DataFrame, c: str) -> Column:
    """NULL test that also treats NaN as missing on floating-point columns."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in floating-point columns (all of them by default)."""
    float_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = set(float_cols if cols is None else [c for c in cols if c in float_cols])
    return df.select(
        *[
            F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
            if f.name in targets
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def missing_features(df: DataFrame, cols: Sequence[str], prefix: str = "miss_", count_col: str = "miss_count") -> DataFrame:
    """0/1 missing flag per column plus their row total, taken before any imputation."""
    flags = [missing_cell(df, c).cast("int").alias(f"{prefix}{c}") for c in cols]
    total = sum((missing_cell(df, c).cast("int") for c in cols), F.lit(0)).alias(count_col)
    return df.select("*", *flags, total)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Constant fill of NULL (and NaN) per column."""
    return df.select(
        *[
            F.when(missing_cell(df, c), F.lit(values[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in df.columns
        ]
    )


def safe_ratio(a: Column, b: Column, offset: float = 0.0, fill=None) -> Column:
    """``a / (b + offset)``; a zero denominator gives NULL (or ``fill``) instead of an error."""
    ratio = F.try_divide(a, b + F.lit(offset)) if offset else F.try_divide(a, b)
    return ratio if fill is None else F.coalesce(ratio, F.lit(fill))


def linear_combination(terms: Mapping[str, float], skip_nulls: bool = False) -> Column:
    """Weighted sum of columns. ``skip_nulls`` treats NULL as 0 (the row-sum form)."""
    out = F.lit(0.0)
    for c, w in terms.items():
        col = F.coalesce(F.col(c), F.lit(0.0)) if skip_nulls else F.col(c)
        out = out + F.lit(float(w)) * col
    return out


def budget_features(df: DataFrame, total: str, parts: Sequence[str], prefix: str = "", clip: bool = False) -> DataFrame:
    """Time-budget residual with NULL as 0: residual, its share, each part's share, exact-zero flag.

    Shares are 0 when the total is 0 or NULL; ``clip`` bounds shares to [0, 1].
    """
    t = F.coalesce(F.col(total), F.lit(0.0))
    residual = t
    for p in parts:
        residual = residual - F.coalesce(F.col(p), F.lit(0.0))

    def share(x: Column) -> Column:
        s = F.when(t == 0, F.lit(0.0)).otherwise(x / t)
        return F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0)) if clip else s

    cols = [
        residual.alias(f"{prefix}residual"),
        share(residual).alias(f"{prefix}residual_share"),
    ]
    cols += [share(F.coalesce(F.col(p), F.lit(0.0))).alias(f"{prefix}{p}_share") for p in parts]
    cols.append((residual == 0).alias(f"{prefix}residual_zero"))
    return df.select("*", *cols)


def slack_features(df: DataFrame, total: str, parts: Sequence[str], eps: float = 1e-10, prefix: str = "") -> DataFrame:
    """Residual defined only when the total and every part are present; violation below ``-eps``."""
    present = F.col(total).isNotNull()
    for p in parts:
        present = present & F.col(p).isNotNull()
    raw = F.col(total)
    for p in parts:
        raw = raw - F.col(p)
    slack = F.when(present, raw)
    return df.select(
        "*",
        slack.alias(f"{prefix}slack"),
        F.coalesce(slack < F.lit(-eps), F.lit(False)).alias(f"{prefix}violation"),
    )


def hinge(col: str, center: float, kind: str) -> Column:
    """``abs``: |x-c|; ``below``: max(c-x, 0); ``above``: max(x-c, 0). NULL stays NULL."""
    x = F.col(col)
    c = F.lit(float(center))
    if kind == "abs":
        return F.abs(x - c)
    if kind == "below":
        return F.when(x.isNotNull(), F.greatest(c - x, F.lit(0.0)))
    if kind == "above":
        return F.when(x.isNotNull(), F.greatest(x - c, F.lit(0.0)))
    raise ValueError(f"unknown hinge kind {kind!r}")


def log1p_positive(col: str | Column) -> Column:
    """``ln(1 + max(x, 0))``; NULL stays NULL."""
    x = F.col(col) if isinstance(col, str) else col
    return F.when(x.isNotNull(), F.log1p(F.greatest(x, F.lit(0.0))))


def cross_category(cols: Sequence[str], sep: str = "_", null_token: str = "Missing") -> Column:
    """Concatenate categories (or bins) with a token for NULL parts."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in cols])


def threshold_flag(cond: Column) -> Column:
    """1 when the condition holds, else 0; a NULL input gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def map_values(col: str, mapping: Mapping[object, object], fallback: Column | None = None) -> Column:
    """Look a value up in a literal map; unmapped values give NULL or ``fallback``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), F.col(col))
    return looked if fallback is None else F.coalesce(looked, fallback)


def exact_value_category(col: str, decimals: int = 2, missing: str = "missing") -> Column:
    """A numeric value as a fixed-point category string, rounded half-even; NULL/NaN -> ``missing``."""
    x = F.col(col)
    text = F.bround(x, decimals).cast(T.DecimalType(38, decimals)).cast("string")
    return F.when(x.isNull() | F.isnan(x), F.lit(missing)).otherwise(text)


def coarse_bin(col: str, width: float) -> Column:
    """``floor(x / width)``; NULL stays NULL."""
    return F.floor(F.col(col) / F.lit(float(width)))


def pairwise_products(cols: Sequence[str], names: Sequence[str] | None = None) -> list[Column]:
    """Every ``xi * xj`` for i < j, no squares."""
    out = []
    k = 0
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            name = names[k] if names else f"{cols[i]}_x_{cols[j]}"
            out.append((F.col(cols[i]) * F.col(cols[j])).alias(name))
            k += 1
    return out


def periodic_terms(x: Column, freqs: Sequence[float] = (0.5, 1.0, 2.0)) -> list[Column]:
    """``sin(pi f x)``, ``cos(pi f x)`` for each frequency."""
    out = []
    for f in freqs:
        out.append(F.sin(F.lit(math.pi * f) * x))
        out.append(F.cos(F.lit(math.pi * f) * x))
    return out


def hard_bound(x: Column, limit: float = 10.0) -> Column:
    """NULL and infinities become 0, then clip to [-limit, limit]."""
    finite = F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(0.0)).otherwise(x)
    return F.least(F.greatest(finite, F.lit(-limit)), F.lit(limit))


def smooth_bound(x: Column, scale: float = 3.0) -> Column:
    """``x / sqrt(1 + (x/scale)^2)``: a soft clip that keeps order."""
    return x / F.sqrt(F.lit(1.0) + F.pow(x / F.lit(scale), 2))


def l2_normalize_array(arr: Column) -> Column:
    """Divide an array by its Euclidean norm; an all-zero array is left unchanged."""
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v * v))
    return F.when(norm == 0, arr).otherwise(F.transform(arr, lambda v: v / norm))


def calendar_features(date_col: str) -> list[Column]:
    """Year, month, day, weekday (Monday=0), day of year, ISO week, weekend, month start/end flags."""
    d = F.col(date_col)
    wd = F.weekday(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        wd.alias("weekday"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        (wd >= 5).alias("weekend"),
        (F.dayofmonth(d) <= 7).alias("month_start"),
        (F.dayofmonth(d) >= 24).alias("month_end"),
    ]


def log_target(col: str) -> Column:
    """Train on ``log1p(max(y, 0))``."""
    return F.log1p(F.greatest(F.col(col), F.lit(0.0)))


def finalize_prediction(x: Column, decimals: int | None = None) -> Column:
    """Invert a log target with ``expm1`` and floor at 0; optionally round half-even."""
    out = F.greatest(F.expm1(x), F.lit(0.0))
    return F.bround(out, decimals) if decimals is not None else out


def decay_weight(date_col: str, as_of: str, rate: float = 0.00035) -> Column:
    """``exp(-rate * max(age_days, 0))`` for rows dated before ``as_of``."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col(date_col))
    return F.exp(F.lit(-rate) * F.greatest(age, F.lit(0)).cast("double"))


def mask_cells(df: DataFrame, id_col: str, cols: Sequence[str], rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Blank each cell independently with probability ``rate``, decided by seed, id and column."""
    return df.select(
        *[
            F.when(unit_hash(seed, F.lit(c), F.col(id_col)) < F.lit(rate), F.lit(None).cast(df.schema[c].dataType))
            .otherwise(F.col(c))
            .alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in ex]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in ex]
