"""Time-weighted attack and defence strengths with a low-score correction, per confederation,
and the scoreline probability grids of scheduled matches built from them.

Matches are first reduced, in Spark, to weighted counts per (confederation, home, away, home
goals, away goals): the likelihood depends on a match only through these, so a confederation's
fit holds at most teams x teams x scorelines rows however many matches it has. Each
confederation is then fitted in its own task (``applyInPandas``) by a projected quasi-Newton
method with an exact gradient; the grids are built with array functions, one row per fixture
until the final explode.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load

AS_OF = "2022-12-31"
DECAY = 0.00035
RATE_CLIP = (0.01, 8.0)
TAU_FLOOR = 1e-8
L2, SUM_PENALTY = 2.0, 1000.0
BOUNDS = {"strength": (-3.0, 3.0), "gamma": (-1.0, 2.0), "rho": (-1.0, 1.0)}
FIXTURES_AFTER = "2026-06-10"
GRID = 9
GRID_RATE_CLIP = (0.05, 6.0)
DEFAULT_RATE = 1.2
GRID_FLOOR = 1e-12
STRENGTH_SCHEMA = "confederation_name string, team_code string, att double, def double, gamma double, rho double"


def weighted_scorelines(spark: SparkSession, root: str) -> DataFrame:
    """Decay-weighted counts per (confederation, home, away, score) of matches up to the as-of date."""
    m = load(spark, root, "match_results").filter(
        F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull() & (F.col("match_date") <= F.lit(AS_OF).cast("date")))
    w = F.exp(F.lit(-DECAY) * F.datediff(F.lit(AS_OF).cast("date"), F.col("match_date")).cast("double"))
    return m.groupBy("confederation_name", "home_team_code", "away_team_code", "home_team_score", "away_team_score").agg(
        F.sum(w).alias("w"))


def _objective(theta, hi, ai, x, y, w, n):
    att, dfn, gamma, rho = theta[:n], theta[n:2 * n], theta[2 * n], theta[2 * n + 1]
    llh, lla = att[hi] + dfn[ai] + gamma, att[ai] + dfn[hi]
    lh_raw, la_raw = np.exp(llh), np.exp(lla)
    lh, la = np.clip(lh_raw, *RATE_CLIP), np.clip(la_raw, *RATE_CLIP)
    free_h = (lh_raw > RATE_CLIP[0]) & (lh_raw < RATE_CLIP[1])
    free_a = (la_raw > RATE_CLIP[0]) & (la_raw < RATE_CLIP[1])
    tau = np.ones_like(lh)
    d_tau_lh, d_tau_la, d_tau_rho = np.zeros_like(lh), np.zeros_like(lh), np.zeros_like(lh)
    c00, c10, c01, c11 = (x == 0) & (y == 0), (x == 1) & (y == 0), (x == 0) & (y == 1), (x == 1) & (y == 1)
    tau[c00] = 1 - lh[c00] * la[c00] * rho
    d_tau_lh[c00], d_tau_la[c00], d_tau_rho[c00] = -la[c00] * rho, -lh[c00] * rho, -lh[c00] * la[c00]
    tau[c10] = 1 + la[c10] * rho
    d_tau_la[c10], d_tau_rho[c10] = rho, la[c10]
    tau[c01] = 1 + lh[c01] * rho
    d_tau_lh[c01], d_tau_rho[c01] = rho, lh[c01]
    tau[c11] = 1 - rho
    d_tau_rho[c11] = -1.0
    floored = tau <= TAU_FLOOR
    tau_f = np.maximum(tau, TAU_FLOOR)
    ll = w * (np.log(tau_f) + x * np.log(lh) - lh + y * np.log(la) - la)
    obj = -ll.sum() + L2 * (np.sum(att ** 2) + np.sum(dfn ** 2)) + SUM_PENALTY * np.sum(att) ** 2
    inv = np.where(floored, 0.0, 1.0 / tau_f)
    # Gradients of the log-likelihood with respect to the log rates and rho.
    g_llh = w * ((x - lh) + inv * d_tau_lh * lh) * free_h
    g_lla = w * ((y - la) + inv * d_tau_la * la) * free_a
    g_rho = np.sum(w * inv * d_tau_rho)
    grad = np.zeros_like(theta)
    np.add.at(grad, hi, -g_llh)
    np.add.at(grad, n + ai, -g_llh)
    np.add.at(grad, ai, -g_lla)
    np.add.at(grad, n + hi, -g_lla)
    grad[2 * n] = -g_llh.sum()
    grad[2 * n + 1] = -g_rho
    grad[:n] += 2 * L2 * att + 2 * SUM_PENALTY * np.sum(att)
    grad[n:2 * n] += 2 * L2 * dfn
    return obj, grad


def _bounds(n):
    lo = np.concatenate([np.full(2 * n, BOUNDS["strength"][0]), [BOUNDS["gamma"][0], BOUNDS["rho"][0]]])
    hi = np.concatenate([np.full(2 * n, BOUNDS["strength"][1]), [BOUNDS["gamma"][1], BOUNDS["rho"][1]]])
    return lo, hi


def minimise(fun, theta, lo, hi, max_iter: int = 5000, memory: int = 10, tol: float = 1e-10):
    """Projected L-BFGS: quasi-Newton steps projected on the box, Armijo backtracking, and the
    free-variable projected gradient as the stopping test."""
    theta = np.clip(theta, lo, hi)
    f, g = fun(theta)
    s_hist, y_hist = [], []
    for _ in range(max_iter):
        pg = np.clip(theta - g, lo, hi) - theta
        if np.max(np.abs(pg)) < tol:
            break
        q = g.copy()
        alphas = []
        for s, yv in reversed(list(zip(s_hist, y_hist))):
            a = s @ q / (yv @ s)
            alphas.append(a)
            q -= a * yv
        if y_hist:
            q *= (s_hist[-1] @ y_hist[-1]) / (y_hist[-1] @ y_hist[-1])
        for (s, yv), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            q += s * (a - yv @ q / (yv @ s))
        d = -q
        if g @ d >= 0:
            d, s_hist, y_hist = -g, [], []
        step = 1.0
        while True:
            cand = np.clip(theta + step * d, lo, hi)
            fc, gc = fun(cand)
            if fc <= f + 1e-4 * (g @ (cand - theta)) or step < 1e-12:
                break
            step *= 0.5
        s, yv = cand - theta, gc - g
        if s @ yv > 1e-12:
            s_hist.append(s)
            y_hist.append(yv)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        if abs(f - fc) < 1e-14 * max(1.0, abs(f)) and np.max(np.abs(s)) < 1e-12:
            theta, f, g = cand, fc, gc
            break
        theta, f, g = cand, fc, gc
    return theta


def fit_confederation(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one confederation's strengths from its weighted scoreline counts."""
    teams = sorted(set(pdf["home_team_code"]) | set(pdf["away_team_code"]))
    pos = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    hi_ = pdf["home_team_code"].map(pos).to_numpy()
    ai_ = pdf["away_team_code"].map(pos).to_numpy()
    x = pdf["home_team_score"].to_numpy(dtype=float)
    y = pdf["away_team_score"].to_numpy(dtype=float)
    w = pdf["w"].to_numpy(dtype=float)
    lo, hi = _bounds(n)
    theta = minimise(lambda t: _objective(t, hi_, ai_, x, y, w, n), np.zeros(2 * n + 2), lo, hi)
    att = theta[:n] - theta[:n].mean()
    return pd.DataFrame({"confederation_name": pdf["confederation_name"].iloc[0], "team_code": teams, "att": att,
                         "def": theta[n:2 * n], "gamma": theta[2 * n], "rho": theta[2 * n + 1]})


def dixon_coles_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence per team and the confederation's home effect and low-score correction."""
    return weighted_scorelines(spark, root).groupBy("confederation_name").applyInPandas(fit_confederation, STRENGTH_SCHEMA)


def scoreline_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Normalised 9x9 grids of home and away goals for every scheduled match."""
    fixtures = load(spark, root, "match_results").filter(
        (F.col("match_date") > F.lit(FIXTURES_AFTER).cast("date")) & F.col("home_team_score").isNull() & F.col("away_team_score").isNull())
    st = dixon_coles_strengths(spark, root)
    home = st.select("confederation_name", F.col("team_code").alias("home_team_code"), F.col("att").alias("att_h"),
                     F.col("def").alias("def_h"), "rho")
    away = st.select("confederation_name", F.col("team_code").alias("away_team_code"), F.col("att").alias("att_a"),
                     F.col("def").alias("def_a"))
    rhos = st.groupBy("confederation_name").agg(F.first("rho").alias("conf_rho"))
    j = fixtures.join(home.drop("rho"), ["confederation_name", "home_team_code"], "left") \
        .join(away, ["confederation_name", "away_team_code"], "left").join(rhos, "confederation_name", "left")
    known = F.col("att_h").isNotNull() & F.col("att_a").isNotNull()
    clip = lambda v: F.least(F.greatest(v, F.lit(GRID_RATE_CLIP[0])), F.lit(GRID_RATE_CLIP[1]))
    lh = F.when(known, clip(F.exp(F.col("att_h") + F.col("def_a")))).otherwise(F.lit(DEFAULT_RATE))
    la = F.when(known, clip(F.exp(F.col("att_a") + F.col("def_h")))).otherwise(F.lit(DEFAULT_RATE))
    rates = j.select("match_id", lh.alias("lh"), la.alias("la"), F.coalesce("conf_rho", F.lit(0.0)).alias("rho"))
    cells = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(GRID - 1)), lambda gx: F.transform(
        F.sequence(F.lit(0), F.lit(GRID - 1)), lambda gy: F.struct(gx.alias("x"), gy.alias("y")))))

    def mass(c):
        x, y, l1, l2, r = c["x"], c["y"], F.col("lh"), F.col("la"), F.col("rho")
        tau = (F.when((x == 0) & (y == 0), 1 - l1 * l2 * r).when((x == 1) & (y == 0), 1 + l2 * r)
               .when((x == 0) & (y == 1), 1 + l1 * r).when((x == 1) & (y == 1), 1 - r).otherwise(F.lit(1.0)))
        pois = F.exp(-l1) * F.pow(l1, x) / F.factorial(x) * F.exp(-l2) * F.pow(l2, y) / F.factorial(y)
        return F.struct(x.alias("x"), y.alias("y"), F.greatest(pois * tau, F.lit(GRID_FLOOR)).alias("p"))

    grid = rates.select("match_id", F.transform(cells, mass).alias("_g"))
    total = F.aggregate("_g", F.lit(0.0), lambda a, c: a + c["p"])
    return grid.select("match_id", total.alias("_t"), F.explode("_g").alias("_c")).select(
        "match_id", F.col("_c.x").cast("int").alias("home_goals"), F.col("_c.y").cast("int").alias("away_goals"),
        (F.col("_c.p") / F.col("_t")).alias("probability"))
