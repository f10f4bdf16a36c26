"""Tune a learned goal forecast for two aims at once: the error in goals, and the stages that follow from them.

The two aims can disagree, so no single best setting is picked: every setting that no other one beats on both
aims is kept, and one of these forecasts the upcoming edition.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import pareto_front
from ..session import checkpoint_root, run_folder
from ..sources.reports import write_report, write_single_csv
from ..sources.tables import load
from .teams import UPCOMING_YEAR, VALID_YEARS, elo_ratings_by_pool, goal_errors, goal_forecasts, quota_labels, stage_scores, team_form_features

SEED, TRIALS, PARALLEL_FITS = 42, 20, 8
HISTORY = ["hist_count", "goals_mean", "goals_median", "goals_std", "goals_last", "goals_last3", "matches_mean", "years_since",
           "stage_last", "stage_best", "stage_mean", "conf_prior"]
FORM = ["n", "for_mean", "against_mean", "diff_mean", "win_rate", "draw_rate", "last10_for", "last10_diff"]
FEATURES = [*HISTORY, *FORM, "elo_before", "matches_before", "year", "is_host"]


def trial_settings(n: int = TRIALS, seed: int = SEED) -> list[dict]:
    """Seeded settings within fixed bounds: 20-60 trees of depth 2-8, at least 1-20 rows in a leaf, row share 0.5-1."""
    rng = random.Random(seed)
    return [{"trial": t, "numTrees": rng.randint(20, 60), "maxDepth": rng.randint(2, 8), "minInstancesPerNode": rng.randint(1, 20),
             "subsamplingRate": round(rng.uniform(0.5, 1.0), 2)} for t in range(n)]


def team_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every team-edition row with features that were known before its year began."""
    hosts = load(spark, root, "tournaments").select("tournament_id", "host_code")
    rows = goal_forecasts(spark, root).drop("pred_goals")
    for known in (team_form_features(spark, root), elo_ratings_by_pool(spark, root).select("season_id", "elo_before", "matches_before")):
        rows = rows.join(known, "season_id")
    rows = rows.join(hosts, "tournament_id", "left").withColumn("is_host", F.coalesce(F.col("team_code") == F.col("host_code"), F.lit(False)))
    checkpoint_root(spark)
    return rows.select("season_id", "country", "confederation_name", "truth", F.col("total_goals").cast("double").alias("total_goals"),
                       F.col("year").alias("edition"), *[F.col(c).cast("double").alias(f"x_{c}") for c in FEATURES]).checkpoint()


def forecast_goals(rows: DataFrame, setting: dict, year: int) -> DataFrame | None:
    """Goals of one edition's teams by a forest fitted on earlier editions; None if no earlier row has goals."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    past = rows.filter((F.col("edition") < year) & F.col("total_goals").isNotNull())
    if past.isEmpty():
        return None
    params = {name: value for name, value in setting.items() if name != "trial"}
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"x_{c}" for c in FEATURES], outputCol="features"),
        RandomForestRegressor(labelCol="total_goals", seed=SEED, **params),
    ]).fit(past)
    return model.transform(rows.filter(F.col("edition") == year)).select(
        F.lit(setting["trial"]).alias("trial"), "season_id", "country", "confederation_name", F.col("edition").alias("year"),
        "truth", "total_goals", F.greatest("prediction", F.lit(0.0)).alias("pred_goals"))


def judge_trials(forecasts: DataFrame) -> DataFrame:
    """Each trial's goal error and stage score, both as plain means over the years that have one, and whether
    any other trial beats it on both."""
    by = ["trial", "year"]
    # The trial stands in for a part of the confederation's name, so that quotas are dealt within a trial.
    pools = forecasts.withColumn("confederation_name", F.struct("trial", "confederation_name"))
    years = goal_errors(forecasts, by).join(stage_scores(quota_labels(pools), by), by, "left")
    means = years.groupBy("trial").agg(F.avg("rmse").alias("rmse"), F.avg("weighted_f1").alias("weighted_f1")).checkpoint()
    front = pareto_front(means, maximize="weighted_f1", minimize="rmse").select("trial", F.lit(True).alias("pareto"))
    return means.join(front, "trial", "left").select("trial", "rmse", "weighted_f1", F.coalesce("pareto", F.lit(False)).alias("pareto"))


def tune_goal_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scores of 20 settings over past editions, with the settings that no other beats flagged.

    Writes every trial's settings and scores, and the upcoming edition's goals and stages by the flagged trial of
    the lowest goal error.
    """
    out_dir = out_dir or run_folder(spark, "goal_tuning")
    rows, settings = team_rows(spark, root), trial_settings()
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fitted = list(pool.map(lambda job: forecast_goals(rows, *job), [(s, year) for s in settings for year in VALID_YEARS]))
    forecasts = reduce(DataFrame.unionAll, [f for f in fitted if f is not None]).checkpoint()
    scores = judge_trials(forecasts)
    write_report(spark.createDataFrame(settings).join(scores, "trial"), f"{out_dir}/trials")
    trials = spark.read.schema("trial int, rmse double, weighted_f1 double, pareto boolean").json(f"{out_dir}/trials")
    kept = trials.filter("pareto").orderBy("rmse", "trial").first()
    upcoming = kept and forecast_goals(rows, settings[kept.trial], UPCOMING_YEAR)
    if upcoming:
        edition = quota_labels(upcoming).select("season_id", "country", F.round("pred_goals", 3).alias("pred_goals"), F.col("pred").alias("stage"))
        write_single_csv(edition, "season_id", f"{out_dir}/forecast", edition.columns)
    return trials
