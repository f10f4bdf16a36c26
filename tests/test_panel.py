import tempfile

import pytest
from pyspark.sql import functions as F

from foldsafe.plans import panel_trends

from .conftest import assert_same_rows, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trend_features_match_sql(spark, scale):
    root = sf_dir(scale)
    assert_same_rows(panel_trends.panel_trend_features(spark, root), panel_trends.PANEL_TREND_FEATURES_SQL, root,
                     ["store_nbr", "family", "date"], tol=1e-7)


def test_trend_features_ignore_the_last_days(spark, tmp_path):
    """Sales dated later than 16 days before the last date change no feature of that date."""
    rows = spark.read.parquet(f"{sf_dir('odd')}/store_daily.parquet")
    last = rows.agg(F.max("date")).first()[0]
    results = []
    for name, shift in (("as stored", 0), ("changed", 1000)):
        changed = rows.withColumn("sales", F.when(F.col("date") > F.date_sub(F.lit(last), 16), F.col("sales") + shift).otherwise(F.col("sales")))
        changed.write.parquet(f"{tmp_path}/{name}/store_daily.parquet")
        features = panel_trends.panel_trend_features(spark, f"{tmp_path}/{name}").filter(F.col("date") == last).drop("sales")
        results.append(sorted(map(str, features.collect())))
    assert results[0] and results[0] == results[1]
