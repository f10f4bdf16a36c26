import datetime

import pytest
from pyspark.sql import functions as F

from foldsafe.plans import panel_forecast

from .conftest import sf_dir


def test_future_covers_every_series(spark, tmp_path):
    root = sf_dir("odd")
    got = panel_forecast.panel_future_forecast(spark, root, out_dir=f"{tmp_path}/run").toPandas()
    rows = spark.read.parquet(f"{root}/store_daily.parquet")
    last, series = rows.agg(F.max("date")).first()[0], rows.select("store_nbr", "family").distinct().count()
    assert len(got) == len(got.drop_duplicates(["store_nbr", "family", "date"])) == series * 16
    assert set(got.date) == {last + datetime.timedelta(days=n) for n in range(1, 17)} and (got.sales >= 0).all()
    stored = spark.read.option("header", True).csv(f"{tmp_path}/run/submission")
    assert stored.count() == len(got) and stored.columns == ["store_nbr", "family", "date", "sales"]
    assert spark.read.json(f"{tmp_path}/run/report").first().worst > 0


def test_inputs_take_the_same_weekday(spark):
    """Made-up values: day n before the forecasts sold n, so the nearest same weekday of day 3 is day 5 before them."""
    row = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(91)), lambda n: n.cast("double")).alias("past"), F.lit(3).alias("ahead"))
    inputs = panel_forecast.model_inputs(F.col("past"), F.col("ahead"))
    expected, newest = row.select(inputs["expected"], inputs["expected"] + inputs["weekday_newest"]).first()
    assert newest == 5 and expected == pytest.approx(sum(5 + 7 * week for week in range(8)) / 8)
