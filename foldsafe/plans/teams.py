"""Team-history jobs of the tournament goal task: point-in-time history per team and edition,
expanding-window splits, match form, Elo ratings, group standings, stage-outcome costs and the
walk-forward backtest of the shrinkage goal forecast with quota stage assignment.

Every "as of" feature is taken strictly before the edition: windows over a team's own history
use frames that end one row (or one year) back, and match-based features join each edition to
the team's running totals as of 1 January of its year.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import splits
from ..sources.tables import load

VALID_YEARS = [2010, 2014, 2018, 2022]
UPCOMING_YEAR = 2026
# Stage ranks of the history features; "final" ranks 6 for the edition's winner and 5 otherwise.
STAGE_RANK = {"group stage": 0, "round of 16": 2, "quarter-finals": 3, "semi-finals": 4, "third-place match": 4}
FINAL_WINNER_RANK, FINAL_RUNNERUP_RANK = 6, 5
# Stage labels of the backtest, from the same vocabulary, and the quota of each label in
# forecast order (best first); a group of 48 or more rows also has 16 "roundof32" places.
STAGE_LABEL = {"group stage": "group", "round of 16": "roundof16", "quarter-finals": "qf", "semi-finals": "sf",
               "third-place match": "sf"}
QUOTAS = [("champion", 1), ("runnerup", 1), ("sf", 2), ("qf", 4), ("roundof16", 8)]
LARGE_GROUP, ROUNDOF32_PLACES = 48, 16
# Forecast weights: recent form, own mean and the confederation's earlier mean.
W_LAST3, W_MEAN, W_PRIOR = 0.55, 0.30, 0.15
DEFAULT_GOALS, DEFAULT_MATCHES, DEFAULT_YEARS_SINCE = 3.0, 3.0, 99
ELO_START, ELO_K = 1500.0, 20.0


def period_splits(spark: SparkSession, root: str, valid_years=VALID_YEARS) -> DataFrame:
    """Expanding-window splits: per validation year, earlier editions train and its own validate."""
    return splits.period_splits(load(spark, root, "team_seasons"), "year", valid_years, "season_id")


PERIOD_SPLITS_SQL = """
SELECT v.valid_year, s.season_id, CASE WHEN s.year < v.valid_year THEN 'train' ELSE 'valid' END AS role
FROM team_seasons s JOIN (VALUES (2010), (2014), (2018), (2022)) v(valid_year) ON s.year <= v.valid_year
"""


def attach_latest_team(spark: SparkSession, root: str, year: int = UPCOMING_YEAR) -> DataFrame:
    """The upcoming edition's rows with the team's latest earlier row (larger season id on ties)."""
    seasons = load(spark, root, "team_seasons")
    earlier = Window.partitionBy("team_code").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.struct("year", "season_id", "stage_reached", "total_goals")).over(earlier)
    with_last = seasons.select("season_id", "team_code", "year", last.alias("_l"))
    return with_last.filter(F.col("year") == year).select(
        "season_id", "team_code", F.col("_l.year").alias("last_year"), F.col("_l.stage_reached").alias("last_stage"),
        F.col("_l.total_goals").alias("last_goals"),
    )


ATTACH_LATEST_TEAM_SQL = """
SELECT t.season_id, t.team_code, p.year AS last_year, p.stage_reached AS last_stage, p.total_goals AS last_goals
FROM team_seasons t LEFT JOIN LATERAL (
  SELECT year, stage_reached, total_goals FROM team_seasons e WHERE e.team_code = t.team_code AND e.year < t.year
  ORDER BY year DESC, season_id DESC LIMIT 1) p ON true
WHERE t.year = 2026
"""


def stage_outcome_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per team and every observed stage outcome: the team's mean goals, the outcome's share of its
    rows, and the cost ``-ln(max(share, 1e-9))``.

    The outcome list (the stage vocabulary: a handful of values) is a scalar subquery exploded on
    each team's counts, so the team-by-outcome grid needs no join.
    """
    rows = load(spark, root, "team_seasons").filter(F.col("stage_reached").isNotNull())
    outcomes = rows.agg(F.array_sort(F.collect_set("stage_reached"))).scalar()
    per_team = rows.groupBy("team_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("total_goals").alias("mean_goals"),
    )
    counts = rows.groupBy("team_code", "stage_reached").agg(F.count(F.lit(1)).alias("_c"))
    grid = per_team.select("team_code", "_n", "mean_goals", F.explode(outcomes).alias("outcome"))
    out = grid.join(counts.withColumnRenamed("stage_reached", "outcome"), ["team_code", "outcome"], "left")
    share = F.coalesce(F.col("_c"), F.lit(0)) / F.col("_n")
    return out.select(
        "team_code", "outcome", "mean_goals", share.alias("share"),
        (-F.log(F.greatest(share, F.lit(1e-9)))).alias("cost"),
    )


STAGE_OUTCOME_DISTRIBUTION_SQL = """
WITH r AS (SELECT * FROM team_seasons WHERE stage_reached IS NOT NULL),
t AS (SELECT team_code, count(*) AS n, avg(total_goals) AS mean_goals FROM r GROUP BY team_code),
o AS (SELECT DISTINCT stage_reached AS outcome FROM r)
SELECT t.team_code, o.outcome, t.mean_goals,
       (SELECT count(*) FROM r WHERE r.team_code = t.team_code AND r.stage_reached = o.outcome) / t.n AS share,
       -ln(greatest((SELECT count(*) FROM r WHERE r.team_code = t.team_code AND r.stage_reached = o.outcome) / t.n, 1e-9)) AS cost
FROM t, o
"""


def scored_matches(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "match_results").filter(
        F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    )


def _appearances(matches: DataFrame) -> DataFrame:
    """One row per side of each match: team, goals for and against."""
    side = F.explode(F.array(
        F.struct(F.col("home_team_code").alias("team_code"), F.col("home_team_score").alias("gf"), F.col("away_team_score").alias("ga")),
        F.struct(F.col("away_team_code").alias("team_code"), F.col("away_team_score").alias("gf"), F.col("home_team_score").alias("ga")),
    ))
    return matches.select("confederation_name", "match_date", "match_id", "tournament_name", side.alias("_s")).select(
        "confederation_name", "match_date", "match_id", "tournament_name", "_s.*"
    )


def group_standings(spark: SparkSession, root: str, cup: str = "Pool Cup", best_thirds: int = 8) -> DataFrame:
    """Cup group tables per (confederation, year): points, goal difference and goals, with the top
    two and the best third-placed teams of each year qualified."""
    cup_matches = scored_matches(spark, root).filter(F.col("tournament_name") == cup)
    apps = _appearances(cup_matches).withColumn("year", F.year("match_date"))
    pts = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    table = apps.groupBy("confederation_name", "year", "team_code").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(pts).cast("long").alias("points"),
        F.sum(F.col("gf") - F.col("ga")).cast("long").alias("goal_diff"),
        F.sum("gf").cast("long").alias("goals_for"),
    )
    order = [F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team_code").asc()]
    ranked = table.withColumn("position", F.row_number().over(Window.partitionBy("confederation_name", "year").orderBy(*order)))
    # One third-placed team per group: the per-year ranking covers a few dozen rows at most.
    third_rank = F.when(F.col("position") == 3, F.row_number().over(
        Window.partitionBy("year", (F.col("position") == 3)).orderBy(*order)))
    return ranked.select(
        "confederation_name", "year", "team_code", "played", "points", "goal_diff", "goals_for", F.col("position").cast("int"),
        ((F.col("position") <= 2) | (F.coalesce(third_rank, F.lit(best_thirds + 1)) <= best_thirds)).alias("qualified"),
    )


GROUP_STANDINGS_SQL = """
WITH m AS (SELECT * FROM match_results WHERE tournament_name = 'Pool Cup' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL),
a AS (SELECT confederation_name, year(match_date) AS year, home_team_code AS team_code, home_team_score AS gf, away_team_score AS ga FROM m
      UNION ALL SELECT confederation_name, year(match_date), away_team_code, away_team_score, home_team_score FROM m),
t AS (SELECT confederation_name, year, team_code, count(*) AS played,
             sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points, sum(gf - ga) AS goal_diff, sum(gf) AS goals_for
      FROM a GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY confederation_name, year ORDER BY points DESC, goal_diff DESC, goals_for DESC, team_code) AS position FROM t),
th AS (SELECT confederation_name, year, team_code,
              row_number() OVER (PARTITION BY year ORDER BY points DESC, goal_diff DESC, goals_for DESC, team_code) AS tr FROM p WHERE position = 3)
SELECT p.confederation_name, p.year, p.team_code, p.played, p.points, p.goal_diff, p.goals_for, CAST(p.position AS INTEGER) AS position,
       p.position <= 2 OR coalesce(th.tr <= 8, false) AS qualified
FROM p LEFT JOIN th USING (confederation_name, year, team_code)
"""


def _as_of_edition(events: DataFrame, seasons: DataFrame, keys: list[str], stats: list[str], order: list[str]) -> DataFrame:
    """Join each edition row to the latest event row of its keys dated before 1 January of its year.

    Both sides are unioned and ordered by (date, probe-first, ``order``) within their keys, and the
    running ``last(..., ignorenulls)`` carries each event's stats forward: an as-of join with one
    shuffle on the keys and no pairwise comparison.
    """
    ev = events.select(*keys, F.col("match_date").alias("_d"), F.lit(1).alias("_k"), *order, F.lit(None).cast("long").alias("season_id"),
                       F.struct(*stats).alias("_st"))
    probes = seasons.select(*keys, F.make_date("year", F.lit(1), F.lit(1)).alias("_d"), F.lit(0).alias("_k"),
                            *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in order], "season_id",
                            F.lit(None).cast(ev.schema["_st"].dataType).alias("_st"))
    w = Window.partitionBy(*keys).orderBy("_d", "_k", *order).rowsBetween(Window.unboundedPreceding, 0)
    both = ev.unionByName(probes).withColumn("_last", F.last("_st", ignorenulls=True).over(w))
    return both.filter(F.col("_k") == 0).select("season_id", "_last.*")


def _elo_replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply matches in the order they arrive; keeps only the current ratings as state."""
    ratings: dict[tuple[str, str], float] = {}
    played: dict[tuple[str, str], int] = {}
    for b in batches:
        out = {"confederation_name": [], "team_code": [], "match_date": [], "match_id": [], "rating": [], "played": []}
        for conf, d, mid, h, a, hs, as_ in zip(b["confederation_name"], b["match_date"], b["match_id"], b["home_team_code"],
                                              b["away_team_code"], b["home_team_score"], b["away_team_score"]):
            kh, ka = (conf, h), (conf, a)
            rh, ra = ratings.get(kh, ELO_START), ratings.get(ka, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
            delta = ELO_K * (s - expected)
            ratings[kh], ratings[ka] = rh + delta, ra - delta
            played[kh], played[ka] = played.get(kh, 0) + 1, played.get(ka, 0) + 1
            for k in (kh, ka):
                out["confederation_name"].append(conf)
                out["team_code"].append(k[1])
                out["match_date"].append(d)
                out["match_id"].append(mid)
                out["rating"].append(ratings[k])
                out["played"].append(played[k])
        yield pd.DataFrame(out)


def elo_history(spark: SparkSession, root: str) -> DataFrame:
    """Every team's rating and match count after each of its matches, replayed per confederation.

    A confederation's matches form one ordered recurrence, so they are shuffled to one partition
    by confederation and sorted there; the replay streams through them in Arrow batches and holds
    only the ratings of that confederation's teams.
    """
    matches = scored_matches(spark, root)
    once = matches.groupBy(
        "confederation_name", "match_date", "home_team_code", "away_team_code", "home_team_score", "away_team_score"
    ).agg(F.min("match_id").alias("match_id"))
    ordered = once.repartition("confederation_name").sortWithinPartitions("confederation_name", "match_date", "match_id")
    return ordered.mapInPandas(
        _elo_replay,
        "confederation_name string, team_code string, match_date date, match_id bigint, rating double, played bigint",
    )


def elo_ratings_by_pool(spark: SparkSession, root: str) -> DataFrame:
    """Each team-edition row's Elo rating and match count before 1 January of its year."""
    seasons = load(spark, root, "team_seasons").select("season_id", "confederation_name", "team_code", "year")
    hist = elo_history(spark, root)
    asof = _as_of_edition(hist, seasons, ["confederation_name", "team_code"], ["rating", "played"], ["match_id"])
    return asof.select(
        "season_id", F.coalesce("rating", F.lit(ELO_START)).alias("elo_before"), F.coalesce("played", F.lit(0)).cast("long").alias("matches_before")
    )


def team_form_features(spark: SparkSession, root: str) -> DataFrame:
    """Each edition row's match form from the team's appearances before 1 January of its year."""
    apps = _appearances(scored_matches(spark, root))
    w = Window.partitionBy("team_code").orderBy("match_date", "match_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    last10 = w.rowsBetween(-9, 0)
    win = (F.col("gf") > F.col("ga")).cast("int")
    draw = (F.col("gf") == F.col("ga")).cast("int")
    running = apps.select(
        "team_code", "match_date", "match_id",
        F.count(F.lit(1)).over(upto).alias("n"),
        F.sum("gf").over(upto).alias("_f"),
        F.sum("ga").over(upto).alias("_a"),
        F.sum(win).over(upto).alias("_w"),
        F.sum(draw).over(upto).alias("_dr"),
        F.avg("gf").over(last10).alias("last10_for"),
        F.avg(F.col("gf") - F.col("ga")).over(last10).alias("last10_diff"),
    )
    seasons = load(spark, root, "team_seasons").select("season_id", "team_code", "year")
    asof = _as_of_edition(running, seasons, ["team_code"], ["n", "_f", "_a", "_w", "_dr", "last10_for", "last10_diff"], ["match_id"])
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    has = n > 0
    return asof.select(
        "season_id", n.alias("n"),
        F.when(has, F.col("_f") / n).otherwise(0.0).alias("for_mean"),
        F.when(has, F.col("_a") / n).otherwise(0.0).alias("against_mean"),
        F.when(has, (F.col("_f") - F.col("_a")) / n).otherwise(0.0).alias("diff_mean"),
        F.when(has, F.col("_w") / n).otherwise(0.33).alias("win_rate"),
        F.when(has, F.col("_dr") / n).otherwise(0.33).alias("draw_rate"),
        F.when(has, F.col("last10_for")).otherwise(0.0).alias("last10_for"),
        F.when(has, F.col("last10_diff")).otherwise(0.0).alias("last10_diff"),
    )


TEAM_FORM_FEATURES_SQL = """
WITH m AS (SELECT * FROM match_results WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL),
a AS (SELECT home_team_code AS team_code, match_date, match_id, home_team_score AS gf, away_team_score AS ga FROM m
      UNION ALL SELECT away_team_code, match_date, match_id, away_team_score, home_team_score FROM m),
j AS (SELECT s.season_id, a.*, row_number() OVER (PARTITION BY s.season_id ORDER BY a.match_date DESC, a.match_id DESC) AS rn
      FROM team_seasons s JOIN a ON a.team_code = s.team_code AND a.match_date < make_date(s.year, 1, 1)),
g AS (SELECT season_id, count(*) AS n, avg(gf) AS for_mean, avg(ga) AS against_mean, avg(gf - ga) AS diff_mean,
             avg(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS win_rate, avg(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS draw_rate,
             avg(gf) FILTER (WHERE rn <= 10) AS last10_for, avg(gf - ga) FILTER (WHERE rn <= 10) AS last10_diff FROM j GROUP BY season_id)
SELECT s.season_id, coalesce(g.n, 0) AS n, coalesce(for_mean, 0.0) AS for_mean, coalesce(against_mean, 0.0) AS against_mean,
       coalesce(diff_mean, 0.0) AS diff_mean, coalesce(win_rate, 0.33) AS win_rate, coalesce(draw_rate, 0.33) AS draw_rate,
       coalesce(last10_for, 0.0) AS last10_for, coalesce(last10_diff, 0.0) AS last10_diff
FROM team_seasons s LEFT JOIN g USING (season_id)
"""


def _stage_rank(stage: Column, won: Column) -> Column:
    mapped = F.create_map(*[x for k, v in STAGE_RANK.items() for x in (F.lit(k), F.lit(v))])
    final = F.when(won, F.lit(FINAL_WINNER_RANK)).otherwise(F.lit(FINAL_RUNNERUP_RANK))
    return F.when(stage == "final", final).otherwise(F.element_at(mapped, stage)).cast("double")


def _seasons_with_rank(spark: SparkSession, root: str) -> DataFrame:
    seasons = load(spark, root, "team_seasons")
    winners = load(spark, root, "tournaments").select("tournament_id", "winner_code")
    won = F.coalesce(F.col("team_code") == F.col("winner_code"), F.lit(False))
    return seasons.join(winners, "tournament_id", "left").withColumn("stage_rank", _stage_rank(F.col("stage_reached"), won))


def _confederation_prior(seasons: DataFrame) -> DataFrame:
    """Mean total goals of each confederation's rows from years before each of its edition years.

    Aggregated to one row per (confederation, year) first, so the running window holds one row
    per edition.
    """
    per_year = seasons.groupBy("confederation_name", "year").agg(
        F.sum("total_goals").alias("_s"), F.count("total_goals").alias("_c")
    )
    before = Window.partitionBy("confederation_name").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    s, c = F.sum("_s").over(before), F.sum("_c").over(before)
    return per_year.select("confederation_name", "year", F.when(c > 0, s / c).otherwise(F.lit(DEFAULT_GOALS)).alias("conf_prior"))


def _median(arr: Column) -> Column:
    srt = F.array_sort(arr)
    n = F.size(srt)
    lo = F.element_at(srt, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(srt, F.ceil((n + 1) / 2).cast("int"))
    return (lo + hi) / 2.0


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time history of each team-edition row, with the confederation prior beside it.

    A team's history is the team's own rows of the same confederation from earlier years (a few
    dozen editions at most), gathered by a window frame that ends one year back.
    """
    seasons = _seasons_with_rank(spark, root)
    hist_rows = F.when(F.col("total_goals").isNotNull(), F.struct(
        "year", F.col("total_goals").cast("double").alias("g"), F.col("matches_played").cast("double").alias("m"),
        F.col("stage_rank").alias("r")))
    earlier = Window.partitionBy("team_code", "confederation_name").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    with_hist = seasons.select(
        "season_id", "confederation_name", "year", "total_goals", "matches_played", "stage_reached", "stage_rank",
        F.array_sort(F.collect_list(hist_rows).over(earlier)).alias("_h"),
    ).join(_confederation_prior(seasons), ["confederation_name", "year"], "left")
    h = F.col("_h")
    g = F.transform(h, lambda x: x["g"])
    n = F.size(h)
    mean = F.aggregate(g, F.lit(0.0), lambda a, x: a + x) / n
    var = F.aggregate(g, F.lit(0.0), lambda a, x: a + x * x) / n - mean * mean
    last3 = F.slice(g, F.greatest(n - 2, F.lit(1)), 3)
    ranks = F.filter(F.transform(h, lambda x: x["r"]), lambda r: r.isNotNull())
    m = F.filter(F.transform(h, lambda x: x["m"]), lambda v: v.isNotNull())
    nr = F.size(ranks)
    prior = F.col("conf_prior")
    has, has_r = n > 0, nr > 0
    return with_hist.select(
        "season_id", "confederation_name", "year", "total_goals", "stage_reached", "stage_rank", "conf_prior",
        n.cast("long").alias("hist_count"),
        F.when(has, mean).otherwise(prior).alias("goals_mean"),
        F.when(has, _median(g)).otherwise(prior).alias("goals_median"),
        F.when(has, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0)).alias("goals_std"),
        F.when(has, F.element_at(g, -1)).otherwise(prior).alias("goals_last"),
        F.when(has, F.aggregate(last3, F.lit(0.0), lambda a, x: a + x) / F.size(last3)).otherwise(prior).alias("goals_last3"),
        F.when(F.size(m) > 0, F.aggregate(m, F.lit(0.0), lambda a, x: a + x) / F.size(m))
        .otherwise(F.lit(DEFAULT_MATCHES)).alias("matches_mean"),
        F.when(has, F.col("year") - F.element_at(h, -1)["year"]).otherwise(F.lit(DEFAULT_YEARS_SINCE)).cast("int").alias("years_since"),
        ranks.alias("stage_ranks"),
        F.when(has_r, F.element_at(ranks, -1)).otherwise(F.lit(0.0)).alias("stage_last"),
        F.when(has_r, F.array_max(ranks)).otherwise(F.lit(0.0)).alias("stage_best"),
        F.when(has_r, F.aggregate(ranks, F.lit(0.0), lambda a, x: a + x) / nr).otherwise(F.lit(0.0)).alias("stage_mean"),
    )


HISTORY_COLUMNS = ["season_id", "hist_count", "goals_mean", "goals_median", "goals_std", "goals_last", "goals_last3",
                   "matches_mean", "years_since", "stage_last", "stage_best", "stage_mean"]


def team_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Goal, match and stage history from strictly earlier editions for every team-edition row."""
    return history_features(spark, root).select(*HISTORY_COLUMNS)


_RANKED_SEASONS_SQL = """
(SELECT s.*, CAST(CASE s.stage_reached WHEN 'group stage' THEN 0 WHEN 'round of 16' THEN 2 WHEN 'quarter-finals' THEN 3
        WHEN 'semi-finals' THEN 4 WHEN 'third-place match' THEN 4
        WHEN 'final' THEN CASE WHEN s.team_code = t.winner_code THEN 6 ELSE 5 END END AS DOUBLE) AS stage_rank
 FROM team_seasons s LEFT JOIN tournaments t USING (tournament_id))"""

TEAM_HISTORY_FEATURES_SQL = f"""
WITH s AS {_RANKED_SEASONS_SQL},
cp AS (SELECT c.confederation_name, c.year, coalesce((SELECT avg(total_goals) FROM team_seasons x
        WHERE x.confederation_name = c.confederation_name AND x.year < c.year), 3.0) AS prior
       FROM (SELECT DISTINCT confederation_name, year FROM team_seasons) c),
h AS (SELECT a.season_id, b.year AS hy, CAST(b.total_goals AS DOUBLE) AS g, CAST(b.matches_played AS DOUBLE) AS m, b.stage_rank AS r
      FROM s a JOIN s b ON a.team_code = b.team_code AND a.confederation_name = b.confederation_name AND b.year < a.year
      WHERE b.total_goals IS NOT NULL),
agg AS (SELECT season_id, count(*) AS n, avg(g) AS gmean, quantile_cont(g, 0.5) AS gmed, stddev_pop(g) AS gstd,
               arg_max(g, hy) AS glast, avg(m) AS mmean, max(hy) AS lasty,
               arg_max(r, hy) FILTER (WHERE r IS NOT NULL) AS slast, max(r) AS sbest, avg(r) AS smean FROM h GROUP BY season_id),
l3 AS (SELECT season_id, avg(g) AS g3 FROM (SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY hy DESC) AS k FROM h) WHERE k <= 3 GROUP BY season_id)
SELECT s.season_id, coalesce(agg.n, 0) AS hist_count, coalesce(gmean, cp.prior) AS goals_mean, coalesce(gmed, cp.prior) AS goals_median,
       coalesce(gstd, 0.0) AS goals_std, coalesce(glast, cp.prior) AS goals_last, coalesce(g3, cp.prior) AS goals_last3,
       coalesce(mmean, 3.0) AS matches_mean, CAST(coalesce(s.year - lasty, 99) AS INTEGER) AS years_since,
       coalesce(slast, 0.0) AS stage_last, coalesce(sbest, 0.0) AS stage_best, coalesce(smean, 0.0) AS stage_mean
FROM s LEFT JOIN agg USING (season_id) LEFT JOIN l3 USING (season_id) LEFT JOIN cp USING (confederation_name, year)
"""


def _stage_label(stage: Column, won: Column) -> Column:
    labels = F.create_map(*[x for k, v in STAGE_LABEL.items() for x in (F.lit(k), F.lit(v))])
    return F.when(stage == "final", F.when(won, F.lit("champion")).otherwise(F.lit("runnerup"))).otherwise(F.element_at(labels, stage))


def _quota_label(pos: Column, group_rows: Column) -> Column:
    """Label of the ``pos``-th best forecast (1-based) in a group of ``group_rows`` rows."""
    out, upto = None, 0
    for label, q in QUOTAS:
        upto += q
        cond = pos <= upto
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    out = out.when((group_rows >= LARGE_GROUP) & (pos <= upto + ROUNDOF32_PLACES), F.lit("roundof32"))
    return out.otherwise(F.lit("group"))


def goal_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """History features of every row with ``pred_goals``, the shrinkage forecast, and ``truth``, its mapped stage."""
    winners = load(spark, root, "tournaments").select("tournament_id", "winner_code")
    seasons = load(spark, root, "team_seasons").select("season_id", "country", "team_code", "tournament_id").join(winners, "tournament_id", "left")
    won = F.coalesce(F.col("team_code") == F.col("winner_code"), F.lit(False))
    pred = W_LAST3 * F.col("goals_last3") + W_MEAN * F.col("goals_mean") + W_PRIOR * F.col("conf_prior")
    return history_features(spark, root).join(seasons, "season_id").withColumn("pred_goals", pred).withColumn(
        "truth", _stage_label(F.col("stage_reached"), won))


def stage_scores(labelled: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy and support-weighted F1 of ``pred`` against ``truth``, over rows with a true label; labels are
    the union of both, and 0/0 counts 0."""
    scored = labelled.filter(F.col("truth").isNotNull())
    true_n = scored.groupBy(*by, F.col("truth").alias("label")).agg(F.count(F.lit(1)).alias("support"))
    pred_n = scored.groupBy(*by, F.col("pred").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    hit_n = scored.filter(F.col("truth") == F.col("pred")).groupBy(*by, F.col("truth").alias("label")).agg(F.count(F.lit(1)).alias("tp"))
    per_label = true_n.join(pred_n, [*by, "label"], "full").join(hit_n, [*by, "label"], "left").fillna(0, ["support", "predicted", "tp"])
    f1 = F.when(F.col("support") + F.col("predicted") > 0, 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    return per_label.groupBy(*by).agg(
        (F.sum(F.col("tp")) / F.sum("support")).alias("accuracy"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def quota_labels(rows: DataFrame) -> DataFrame:
    """Rows with ``pred``, the stage label by rank of ``pred_goals`` within each confederation's edition."""
    grp = Window.partitionBy("confederation_name", "year")
    return rows.withColumn("_pos", F.row_number().over(grp.orderBy(F.col("pred_goals").desc(), F.col("season_id").asc()))) \
        .withColumn("_n", F.count(F.lit(1)).over(grp)).withColumn("pred", _quota_label(F.col("_pos"), F.col("_n"))).drop("_pos", "_n")


def goal_errors(rows: DataFrame, by: list[str]) -> DataFrame:
    """All rows counted, and the RMSE of ``pred_goals`` over those with known goals."""
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.pow(F.col("pred_goals") - F.col("total_goals"), 2))).alias("rmse"))


def team_goal_walk_forward(spark: SparkSession, root: str, valid_years=VALID_YEARS) -> DataFrame:
    """Per validation year: RMSE of the shrinkage goal forecast, and accuracy and support-weighted
    F1 of the quota stage labels assigned in forecast order within each confederation edition."""
    labelled = quota_labels(goal_forecasts(spark, root).filter(F.col("year").isin(list(valid_years))))
    return goal_errors(labelled, ["year"]).join(stage_scores(labelled, ["year"]), "year", "left").select(
        F.col("year").cast("int"), F.col("rows").cast("long"), "rmse", "accuracy", "weighted_f1"
    )
