"""Trend features of the store panel that look 16 days ahead: lag ratios, rolling statistics of many
widths, and the past means of the store and of the product family.

All windows are over one series or one store, and neither outgrows the fixed calendar times the
fixed list of families, however many stores the panel gains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .panel import SERIES, panel_rows

GAP = 16
LAG_RATIOS = [(7, 14), (14, 28), (28, 56), (56, 112), (112, 224)]
SPREAD_WIDTHS = [28, 56]
BASE_WIDTH = 7
# Each width as two narrower ones, so that a sum over 364 rows adds two numbers and not 364.
WIDTHS = {14: (7, 7), 21: (14, 7), 28: (14, 14), 42: (28, 14), 56: (28, 28), 84: (56, 28), 112: (56, 56), 168: (112, 56),
          224: (112, 112), 280: (224, 56), 364: (280, 84)}


def _with_family_means(rows: DataFrame) -> DataFrame:
    """Mean sales of the family in all stores up to ``GAP`` days before. The table of means has one row
    per family and calendar day, both of which are fixed, so it can be broadcast."""
    days = rows.groupBy("family", "day").agg(F.sum("known").alias("s"), F.count("known").alias("n"))
    past = Window.partitionBy("family").orderBy("day").rangeBetween(Window.unboundedPreceding, -GAP)
    means = days.select("family", "day", F.try_divide(F.sum("s").over(past), F.sum("n").over(past)).alias("family_mean"))
    return rows.join(F.broadcast(means), ["family", "day"])


def panel_trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the panel with features that sales of the last 16 days before it cannot change.

    NaN sales count as missing. The rows are shuffled by store once; the series windows reuse that.
    """
    rows = _with_family_means(panel_rows(spark, root).select(
        *SERIES, "date", F.unix_date("date").alias("day"), "sales", F.nanvl("sales", F.lit(None).cast("double")).alias("known")))
    store_past = Window.partitionBy("store_nbr").orderBy("day").rangeBetween(Window.unboundedPreceding, -GAP)
    series = Window.partitionBy(*SERIES).orderBy("day")
    week = series.rowsBetween(1 - BASE_WIDTH, 0)
    rows = rows.withColumn("store_mean", F.avg("known").over(store_past)).withColumns({
        f"s{BASE_WIDTH}": F.coalesce(F.sum("known").over(week), F.lit(0.0)), f"n{BASE_WIDTH}": F.count("known").over(week)})
    for width, (near, far) in WIDTHS.items():
        rows = rows.withColumns({
            f"s{width}": F.col(f"s{near}") + F.lag(f"s{far}", near, 0.0).over(series),
            f"n{width}": F.col(f"n{near}") + F.lag(f"n{far}", near, 0).over(series)})

    value = lambda k: F.lag("known", GAP - 1 + k).over(series)
    before = lambda name: F.lag(name, GAP).over(series)
    spread = lambda width: series.rowsBetween(1 - GAP - width, -GAP)
    return rows.select(
        *SERIES, "date", "sales",
        *[F.try_divide(value(a), value(b) + 1).alias(f"lag_ratio_{a}_{b}") for a, b in LAG_RATIOS],
        (value(1) - value(7)).alias("trend_1_7"),
        *[F.try_divide(before(f"s{w}"), before(f"n{w}")).alias(f"roll_mean_{w}") for w in [BASE_WIDTH, *WIDTHS]],
        *[F.stddev_samp("known").over(spread(w)).alias(f"roll_std_{w}") for w in SPREAD_WIDTHS],
        F.min("known").over(spread(28)).alias("roll_min_28"), F.max("known").over(spread(28)).alias("roll_max_28"),
        "store_mean", "family_mean")


def _sql() -> str:
    frame = lambda w: f"OVER (s ROWS BETWEEN {w + 15} PRECEDING AND 16 PRECEDING)"
    ratios = ", ".join(f"lag(k, {15 + a}) OVER s / nullif(lag(k, {15 + b}) OVER s + 1, 0) AS lag_ratio_{a}_{b}" for a, b in LAG_RATIOS)
    means = ", ".join(f"avg(k) {frame(w)} AS roll_mean_{w}" for w in [BASE_WIDTH, *WIDTHS])
    past = "ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 16 DAY PRECEDING"
    return f"""
WITH d AS (SELECT store_nbr, family, date, arg_max(sales, id) AS sales, CASE WHEN NOT isnan(arg_max(sales, id)) THEN arg_max(sales, id) END AS k
           FROM store_daily GROUP BY ALL)
SELECT store_nbr, family, date, sales, {ratios}, lag(k, 16) OVER s - lag(k, 22) OVER s AS trend_1_7, {means},
       stddev_samp(k) {frame(28)} AS roll_std_28, stddev_samp(k) {frame(56)} AS roll_std_56,
       min(k) {frame(28)} AS roll_min_28, max(k) {frame(28)} AS roll_max_28,
       avg(k) OVER (PARTITION BY store_nbr {past}) AS store_mean, avg(k) OVER (PARTITION BY family {past}) AS family_mean
FROM d WINDOW s AS (PARTITION BY store_nbr, family ORDER BY date)
"""


PANEL_TREND_FEATURES_SQL = _sql()
