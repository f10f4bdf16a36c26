"""Forecasts of daily sales for the 16 days after the last known date, directly or day by day.

A series is described by an array of its daily values, newest first, so that a forecast's inputs are array
expressions: recent levels and the mean of the same weekday. The direct model sees what was known before the
16 days began and how far ahead a day lies. The recursive one always looks one day ahead and takes its own
forecasts for the days before. Both learn from the same days of earlier 16-day blocks, and both predict the
difference to the weekday's mean on a logarithmic scale. Of forecast days only the calendar is used.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import finalize_prediction, log_target
from ..operators import metrics as mx
from ..session import checkpoint_root, run_folder
from ..sources.reports import write_report, write_single_csv
from .panel import HORIZON, SERIES, _holidays_on_dates, panel_rows, walk_forward_windows

PAST_DAYS = 91
TRAINING_BLOCKS = 12
WEEKS = 8


def series_blocks(rows: DataFrame, last: datetime.date, blocks: range) -> DataFrame:
    """``(series, block, origin, values)``: daily log sales around the start of each 16-day block, newest first.

    Block 0 starts the day after ``last`` and block n lies n times 16 days earlier. The first 16 values are
    the block's own days, the others the ``PAST_DAYS`` before it; days without a row are NULL. A row finds its
    blocks by arithmetic, and a group holds one value a day.
    """
    gap = lambda block: F.datediff(F.lit(last), "date") + 1 - block * HORIZON
    near = F.filter(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])), lambda block: gap(block).between(1 - HORIZON, PAST_DAYS))
    days = rows.select(*SERIES, "date", log_target("sales").alias("value"), F.explode(near).alias("block"))
    by_place = days.groupBy(*SERIES, "block").agg(F.map_from_entries(F.collect_list(F.struct(gap(F.col("block")) + HORIZON, "value"))).alias("known"))
    places = F.sequence(F.lit(1), F.lit(HORIZON + PAST_DAYS))
    return by_place.select(*SERIES, "block", F.date_sub(F.date_add(F.lit(last), 1), F.col("block") * HORIZON).alias("origin"),
                           F.transform(places, lambda place: F.try_element_at("known", place)).alias("values"))


def _mean(values: Column) -> Column:
    known = F.filter(values, lambda x: x.isNotNull())
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))


def model_inputs(past: Column, ahead: Column) -> dict[str, Column]:
    """Inputs for the day ``ahead`` days after the newest value of ``past``; ``expected`` is the mean of its weekday."""
    nearest = 7 - F.pmod(ahead - 1, F.lit(7))
    weekday = F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda week: F.try_element_at(past, (nearest + 7 * week).cast("int")))
    levels = {f"level_{days}": _mean(F.slice(past, 1, days)) for days in (7, 28, PAST_DAYS)}
    expected = F.coalesce(_mean(weekday), levels["level_28"], levels[f"level_{PAST_DAYS}"], F.lit(0.0))
    idle = _mean(F.transform(F.slice(past, 1, 28), lambda x: (x == 0).cast("double")))
    inputs = {**levels, "newest": F.try_element_at(past, F.lit(1)), "weekday_newest": F.try_element_at(weekday, F.lit(1)),
              "weekday_recent": _mean(F.slice(weekday, 1, 3))}
    return {"expected": expected, **{name: F.coalesce(x, expected) - expected for name, x in inputs.items()},
            "idle": F.coalesce(idle, F.lit(1.0)), "ahead": ahead.cast("double")}


CALENDAR = {"weekday": F.weekday, "day": F.dayofmonth, "month": F.month}
INPUTS = ["expected", "level_7", "level_28", f"level_{PAST_DAYS}", "newest", "weekday_newest", "weekday_recent", "idle", "ahead",
          *CALENDAR, "is_holiday", "is_event"]


def _with_inputs(days: DataFrame, holidays: DataFrame, past: Column, ahead: Column) -> DataFrame:
    """Days with all model inputs; ``days`` has a ``date``."""
    flags = [F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c) for c in ("is_holiday", "is_event")]
    kept = days.join(holidays.select("date", "is_holiday", "is_event"), "date", "left")
    return kept.select(*days.columns, *[x.alias(name) for name, x in model_inputs(past, ahead).items()],
                       *[part("date").cast("double").alias(name) for name, part in CALENDAR.items()], *flags)


def fit_models(rows: DataFrame, last: datetime.date, holidays: DataFrame, recursive: bool = False, max_iter: int = 30) -> list[PipelineModel]:
    """The direct model and, if wanted, the one that looks one day ahead, fitted on rows up to ``last``."""
    days = series_blocks(rows, last, range(1, TRAINING_BLOCKS + 1)).select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"))
    days = days.withColumn("target", F.try_element_at("values", HORIZON + 1 - F.col("step"))).filter("target IS NOT NULL").withColumn(
        "date", F.date_add("origin", F.col("step") - 1)).checkpoint()
    views = [(F.slice("values", HORIZON + 1, PAST_DAYS), F.col("step"))]
    if recursive:
        views.append((F.slice("values", HORIZON + 2 - F.col("step"), F.lit(PAST_DAYS)), F.lit(1)))
    trees = GBTRegressor(labelCol="difference", featuresCol="features", maxIter=max_iter, maxDepth=5, stepSize=0.1, maxBins=64,
                         subsamplingRate=0.8, seed=42)
    assembler = VectorAssembler(inputCols=INPUTS, outputCol="features")
    return [Pipeline(stages=[assembler, trees]).fit(
        _with_inputs(days, holidays, past, ahead).withColumn("difference", F.col("target") - F.col("expected"))) for past, ahead in views]


def _state(rows: DataFrame, series: DataFrame, last: datetime.date) -> DataFrame:
    """Every series with its values up to ``last``, newest first; a series without any has NULLs."""
    known = series_blocks(rows, last, range(1)).select(*SERIES, F.slice("values", HORIZON + 1, PAST_DAYS).alias("past"))
    silent = F.array_repeat(F.lit(None).cast("double"), PAST_DAYS)
    return series.join(known, SERIES, "left").withColumn("past", F.coalesce("past", silent))


def forecast_directly(model: PipelineModel, state: DataFrame, last: datetime.date, holidays: DataFrame) -> DataFrame:
    """``(series, date, forecast)`` of the 16 days after ``last``."""
    days = state.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step")).withColumn("date", F.date_add(F.lit(last), F.col("step")))
    scored = model.transform(_with_inputs(days, holidays, F.col("past"), F.col("step")))
    return scored.select(*SERIES, "date", finalize_prediction(F.col("expected") + F.col("prediction")).alias("forecast"))


def forecast_day_by_day(model: PipelineModel, state: DataFrame, last: datetime.date, holidays: DataFrame) -> DataFrame:
    """The same by a model that looks one day ahead: each day's forecast is the newest value of the next.

    All series take a step at once; every step starts from a checkpoint.
    """
    days = []
    for step in range(1, HORIZON + 1):
        day = state.withColumn("date", F.date_add(F.lit(last), step))
        value = F.greatest(F.col("expected") + F.col("prediction"), F.lit(0.0))
        scored = model.transform(_with_inputs(day, holidays, F.col("past"), F.lit(1))).select(*SERIES, "date", "past", value.alias("value")).checkpoint()
        days.append(scored.select(*SERIES, "date", finalize_prediction(F.col("value")).alias("forecast")))
        state = scored.select(*SERIES, F.concat(F.array("value"), F.slice("past", 1, PAST_DAYS - 1)).alias("past"))
    return reduce(DataFrame.unionAll, days)


def _windows(spark: SparkSession, root: str) -> list[tuple[int, datetime.date, datetime.date]]:
    return [(row["window"], row["valid_start"], row["valid_end"]) for row in walk_forward_windows(spark, root).collect()]


def backtest(spark: SparkSession, root: str, out_dir: str, recursive: bool = False) -> DataFrame:
    """Write the forecasts of each walk-forward window, made from earlier rows only, and score them.

    ``(window, strategy, rows, smape, rmsle)``. A row whose series was unknown before the window gets a
    forecast from the calendar alone.
    """
    checkpoint_root(spark)
    rows, holidays = panel_rows(spark, root).select(*SERIES, "date", "sales").checkpoint(), _holidays_on_dates(spark, root)

    def run(window: tuple[int, datetime.date, datetime.date]) -> None:
        number, start, end = window
        before, last = rows.filter(F.col("date") < F.lit(start)), start - datetime.timedelta(days=1)
        actual = rows.filter(F.col("date").between(F.lit(start), F.lit(end)))
        state = _state(before, actual.select(*SERIES).distinct(), last).checkpoint()
        direct, *one_day = fit_models(before, last, holidays, recursive)
        forecasts = forecast_directly(direct, state, last, holidays).withColumn("strategy", F.lit("direct"))
        if one_day:
            forecasts = forecasts.unionByName(forecast_day_by_day(one_day[0], state, last, holidays).withColumn("strategy", F.lit("recursive")))
        actual.join(forecasts, [*SERIES, "date"]).write.parquet(f"{out_dir}/window={number}")

    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(run, _windows(spark, root)))
    return mx.forecast_scores(spark.read.parquet(out_dir), "sales", "forecast", ["window", "strategy"])


def panel_future_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Expected sales of every store and product family on each of the 16 days after the last known date.

    Silent series and closing days are included. Writes a report of the error over the walk-forward
    windows and the forecasts as one CSV file, once they are complete and in range.
    """
    out_dir = out_dir or run_folder(spark, "panel_future_forecast")
    scores = backtest(spark, root, f"{out_dir}/backtest")
    write_report(scores.agg(F.avg("rmsle").alias("mean"), F.stddev_samp("rmsle").alias("spread"), F.max("rmsle").alias("worst")), f"{out_dir}/report")
    rows, holidays = panel_rows(spark, root).select(*SERIES, "date", "sales").checkpoint(), _holidays_on_dates(spark, root)
    last = rows.agg(F.max("date")).first()[0]
    series = rows.select(*SERIES).distinct()
    model, = fit_models(rows, last, holidays)
    forecast_directly(model, _state(rows, series, last), last, holidays).withColumnRenamed("forecast", "sales").write.parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    sound = F.count_if((F.col("sales") >= 0) & (F.col("sales") < float("inf")))
    if forecasts.agg(sound).first()[0] != HORIZON * series.count():
        raise RuntimeError("forecasts are incomplete or out of range")
    write_single_csv(forecasts, [*SERIES, "date"], f"{out_dir}/submission", forecasts.columns)
    return forecasts


def direct_vs_recursive_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """SMAPE and RMSLE of both ways to forecast, per walk-forward window; window 0 sums the rows and averages the rest."""
    scores = backtest(spark, root, out_dir or run_folder(spark, "direct_vs_recursive"), recursive=True).select(
        F.col("window").cast("int"), "strategy", F.col("rows").cast("long"), "smape", "rmsle").checkpoint()
    total = scores.groupBy("strategy").agg(F.sum("rows").alias("rows"), F.avg("smape").alias("smape"), F.avg("rmsle").alias("rmsle"))
    return scores.unionByName(total.withColumn("window", F.lit(0)))
