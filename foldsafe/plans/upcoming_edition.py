"""Forecast of the upcoming edition: goals by the shrinkage forecast, stages by the rule that did best so far."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.reports import write_report, write_single_csv
from .teams import UPCOMING_YEAR, VALID_YEARS, goal_errors, goal_forecasts, stage_scores

# Stage label of each rank that a history can hold.
RANK_LABEL = {0: "group", 2: "roundof16", 3: "qf", 4: "sf", 5: "runnerup", 6: "champion"}
TIE = 1e-9


def _label(rank: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in RANK_LABEL.items() for x in pair]), rank.cast("int"))


def _most_frequent(ranks: Column) -> Column:
    """The most frequent label of a history; of equally frequent ones the first in the alphabet."""
    count = lambda rank: F.size(F.filter(ranks, lambda other: other == rank))
    by_count = F.array_min(F.transform(ranks, lambda rank: F.struct((-count(rank)).alias("count"), _label(rank).alias("label"))))
    return by_count["label"]


def stage_rules() -> dict[str, Column]:
    """Rules that predict a stage from ``stage_ranks``, in the order that settles ties; teams without history say group."""
    ranks = F.col("stage_ranks")
    return {rule: F.coalesce(F.when(F.size(ranks) > 0, label), F.lit("group")) for rule, label in {
        "group": F.lit("group"), "last": _label(F.try_element_at(ranks, F.lit(-1))), "mode": _most_frequent(ranks), "best": _label(F.array_max(ranks))}.items()}


def upcoming_edition_forecast(spark: SparkSession, root: str, out_dir: str | None = None, year: int = UPCOMING_YEAR) -> DataFrame:
    """Expected goals and stage of every team in the upcoming edition, and the rule behind the stage.

    Each rule is scored on past editions by the mean of their support-weighted F1; the best one predicts. Writes
    the rules' scores, the goal error of each past edition, and the forecast as one CSV file.
    """
    out_dir = out_dir or run_folder(spark, "upcoming_edition")
    teams = goal_forecasts(spark, root)
    past = teams.filter(F.col("year").isin(VALID_YEARS))
    rules = stage_rules()
    judged = reduce(DataFrame.unionAll, [
        past.select("year", "truth", label.alias("pred"), F.lit(rule).alias("rule")) for rule, label in rules.items()])
    scores = stage_scores(judged, ["rule", "year"]).select("rule", "year", "weighted_f1")
    write_report(scores, f"{out_dir}/rule_scores")
    write_report(goal_errors(past, ["year"]), f"{out_dir}/goal_errors")
    means = {row.rule: row.score for row in scores.groupBy("rule").agg(F.avg("weighted_f1").alias("score")).collect()}  # a row a rule
    best = next(rule for rule in rules if not means or means[rule] >= max(means.values()) - TIE)
    forecast = teams.filter(F.col("year") == year).select(
        "season_id", "country", F.greatest("pred_goals", F.lit(0.0)).alias("pred_goals"), rules[best].alias("stage"), F.lit(best).alias("rule"))
    write_single_csv(forecast.withColumn("pred_goals", F.round("pred_goals", 3)), "season_id", f"{out_dir}/forecast", forecast.columns)
    return forecast
