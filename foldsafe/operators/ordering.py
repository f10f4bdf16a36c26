"""Running totals, positions and ranks over a sorted table without sending a group to one task.

``Window.partitionBy(g).orderBy(x)`` puts every row of a group in one task, and one group may
hold a third of the data. Here the order key is first cut into buckets (quantile edges learned in
one aggregate, or the top bits of a uniform hash); each bucket is totalled, the small table of
bucket totals gets its running offsets, and only then is each bucket windowed on its own. Equal
keys always share a bucket, so the result is exact; the bucket edges affect speed only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_on, with_constants

DEFAULT_BUCKETS = 64


def _cols(xs) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs or [])


def with_buckets(df: DataFrame, by: Sequence[str], order_col: str, n_buckets: int = DEFAULT_BUCKETS,
                 bucket: Column | None = None) -> DataFrame:
    """Add ``_bkt``: a bucket id monotone in ``order_col`` within each group."""
    if bucket is not None:
        return df.withColumn("_bkt", bucket)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.groupBy(*by).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(order_col, probs, 10000))).alias("_edges")
    )
    joined = join_on(df, edges, by) if by else with_constants(df, edges)
    return joined.withColumn("_bkt", F.size(F.filter("_edges", lambda e: e < F.col(order_col)))).drop("_edges")


def exclusive_running(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    values: Sequence[str],
    agg: str = "sum",
    n_buckets: int = DEFAULT_BUCKETS,
    bucket: Column | None = None,
    totals: bool = True,
) -> DataFrame:
    """For a table unique on ``(by, order_col)``: aggregate of each value over strictly earlier rows.

    Adds ``<v>_below`` (0 / NULL when there are none) and, for sums, the group total ``<v>_total``.
    ``agg`` is ``sum``, ``min`` or ``max``.
    """
    by = _cols(by)
    fn = {"sum": F.sum, "min": F.min, "max": F.max}[agg]
    b = with_buckets(df, by, order_col, n_buckets, bucket)
    per_bucket = b.groupBy(*by, "_bkt").agg(*[fn(v).alias(f"_b_{v}") for v in values])
    w_off = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by,
        "_bkt",
        *[fn(f"_b_{v}").over(w_off).alias(f"_off_{v}") for v in values],
        *([F.sum(f"_b_{v}").over(Window.partitionBy(*by)).alias(f"{v}_total") for v in values] if totals and agg == "sum" else []),
    )
    joined = join_on(b, offsets, by + ["_bkt"])
    w_in = Window.partitionBy(*by, "_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for v in values:
        inside = fn(v).over(w_in)
        if agg == "sum":
            below = F.coalesce(F.col(f"_off_{v}"), F.lit(0)) + F.coalesce(inside, F.lit(0))
        else:
            both = F.array_compact(F.array(F.col(f"_off_{v}"), inside))
            below = F.array_min(both) if agg == "min" else F.array_max(both)
        out = out.withColumn(f"{v}_below", below)
    return out.drop("_bkt", *[f"_off_{v}" for v in values])


def positions(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    out: str = "pos",
    n_buckets: int = DEFAULT_BUCKETS,
    bucket: Column | None = None,
) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order (last column unique)."""
    by, order_cols = _cols(by), _cols(order_cols)
    b = with_buckets(df, by, order_cols[0], n_buckets, bucket)
    counts = b.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bkt", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    joined = join_on(b, offsets, by + ["_bkt"])
    w_in = Window.partitionBy(*by, "_bkt").orderBy(*order_cols)
    return joined.withColumn(out, F.col("_off") + F.row_number().over(w_in) - 1).drop("_bkt", "_off")


def hash_bucket(hash_col: str, bits: int = 10, hash_bits: int = 60) -> Column:
    """Top bits of a uniform 60-bit hash: an order-preserving bucket with even sizes."""
    return F.shiftright(F.col(hash_col), hash_bits - bits)


def unit_bucket(score: str, n_buckets: int = 4096) -> Column:
    """Equal-width bucket of a score from 0 to 1, known without a look at the data.

    Any other score falls in the first or last bucket, NULL in the first and NaN in the last, as they sort.
    """
    place = F.greatest(F.least(F.col(score) * n_buckets, F.lit(float(n_buckets))), F.lit(-1.0))
    return F.when(F.col(score).isNull(), F.lit(-1)).otherwise(F.floor(place).cast("int"))


def rank_normalize(df: DataFrame, score: str, by: Sequence[str] = (), out: str = "rank", bucket: Column | None = None) -> DataFrame:
    """Average rank of ties divided by the group's count, in (0, 1].

    ``(count smaller + (count equal + 1) / 2) / count``. NULL scores are not ranked (NULL rank).
    ``bucket`` never falls as the score rises, such as ``unit_bucket``; without it, bucket edges are learned in a pass of their own.
    """
    by = _cols(by)
    scored = df.filter(F.col(score).isNotNull())
    counts = scored.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_c"))
    run = exclusive_running(counts, by, score, ["_c"], bucket=bucket)
    ranks = run.select(
        *by, score, ((F.col("_c_below") + (F.col("_c") + F.lit(1)) / F.lit(2.0)) / F.col("_c_total")).alias(out)
    )
    return join_on(df, ranks, by + [score], how="left")


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), position: str = "position") -> DataFrame:
    """Best ``k`` rows by ``order`` (each a sort expression, last one unique), globally or per group."""
    by = _cols(by)
    if not by:
        best = df.orderBy(*order).limit(k)
        return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def pareto_front(df: DataFrame, maximize: str, minimize: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows that no other row matches on both objectives while beating on one.

    A row is dominated by a row with a strictly larger ``maximize`` value and a ``minimize`` value at
    most its own, or by a row with an equal ``maximize`` value and a strictly smaller ``minimize``.
    Both reduce to running minima over ``maximize`` in descending order, so no pairs are formed.
    """
    by = _cols(by)
    per_value = df.groupBy(*by, maximize).agg(F.min(minimize).alias("_best_min"))
    neg = per_value.withColumn("_neg", -F.col(maximize))
    run = exclusive_running(neg, by, "_neg", ["_best_min"], agg="min", totals=False)
    joined = join_on(df, run.select(*by, maximize, "_best_min", F.col("_best_min_below").alias("_better_min")), by + [maximize])
    kept = joined.filter(
        (F.col(minimize) <= F.col("_best_min")) & (F.col("_better_min").isNull() | (F.col("_better_min") > F.col(minimize)))
    )
    return kept.drop("_best_min", "_better_min")
