import math

import pytest
from pyspark.sql import functions as F

from foldsafe.plans import teams

from .conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("period_splits", ["valid_year", "season_id"]),
    ("attach_latest_team", ["season_id"]),
    ("stage_outcome_distribution", ["team_code", "outcome"]),
    ("group_standings", ["confederation_name", "year", "team_code"]),
    ("team_form_features", ["season_id"]),
    ("team_history_features", ["season_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, name, key, scale):
    root = sf_dir(scale)
    df = getattr(teams, name)(spark, root)
    assert_same_rows(df, getattr(teams, name.upper() + "_SQL"), root, key, tol=1e-9)


def _elo_by_hand(root):
    con = duck(root)
    matches = con.execute("""SELECT confederation_name, match_date, min(match_id) AS mid, home_team_code, away_team_code,
        home_team_score, away_team_score FROM match_results WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
        GROUP BY confederation_name, match_date, home_team_code, away_team_code, home_team_score, away_team_score
        ORDER BY confederation_name, match_date, mid""").fetchall()
    seasons = con.execute("SELECT season_id, confederation_name, team_code, year FROM team_seasons").fetchall()
    out = {}
    for sid, conf, team, year in seasons:
        r, n = {}, {}
        for c, d, _, h, a, hs, as_ in matches:
            if c != conf or d.year >= year:
                continue
            rh, ra = r.get(h, 1500.0), r.get(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
            r[h], r[a] = rh + 20 * (s - e), ra - 20 * (s - e)
            n[h], n[a] = n.get(h, 0) + 1, n.get(a, 0) + 1
        out[sid] = (r.get(team, 1500.0), n.get(team, 0))
    return out


def test_elo_matches_sequential_replay(spark):
    root = sf_dir("odd")
    want = _elo_by_hand(root)
    got = {r.season_id: (r.elo_before, r.matches_before) for r in teams.elo_ratings_by_pool(spark, root).collect()}
    assert set(got) == set(want)
    for k, (elo, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(elo, abs=1e-9), k


def _walk_forward_by_hand(root):
    con = duck(root)
    hist = {r[0]: r for r in con.execute(teams.TEAM_HISTORY_FEATURES_SQL).fetchall()}
    rows = con.execute("""SELECT s.season_id, s.confederation_name, s.year, s.total_goals, s.stage_reached, s.team_code = t.winner_code,
        coalesce((SELECT avg(total_goals) FROM team_seasons x WHERE x.confederation_name = s.confederation_name AND x.year < s.year), 3.0)
        FROM team_seasons s LEFT JOIN tournaments t USING (tournament_id) WHERE s.year IN (2010, 2014, 2018, 2022)""").fetchall()
    label = {"group stage": "group", "round of 16": "roundof16", "quarter-finals": "qf", "semi-finals": "sf", "third-place match": "sf"}
    groups = {}
    for sid, conf, year, goals, stage, won, prior in rows:
        h = hist[sid]
        pred = 0.55 * h[6] + 0.30 * h[2] + 0.15 * prior
        truth = ("champion" if won else "runnerup") if stage == "final" else label.get(stage)
        groups.setdefault((conf, year), []).append((pred, sid, goals, truth))
    per_year = {}
    for (conf, year), g in groups.items():
        g.sort(key=lambda x: (-x[0], x[1]))
        quotas = [("champion", 1), ("runnerup", 1), ("sf", 2), ("qf", 4), ("roundof16", 8)]
        if len(g) >= 48:
            quotas.append(("roundof32", 16))
        labels = [lab for lab, q in quotas for _ in range(q)]
        for i, (pred, sid, goals, truth) in enumerate(g):
            per_year.setdefault(year, []).append((pred, goals, truth, labels[i] if i < len(labels) else "group"))
    out = {}
    for year, rs in per_year.items():
        scored = [r for r in rs if r[1] is not None]
        rmse = math.sqrt(sum((p - g) ** 2 for p, g, _, _ in scored) / len(scored))
        lab = [(t, p) for _, _, t, p in rs if t is not None]
        acc = sum(t == p for t, p in lab) / len(lab)
        f1 = 0.0
        for c in {t for t, _ in lab} | {p for _, p in lab}:
            tp = sum(t == c and p == c for t, p in lab)
            sup = sum(t == c for t, _ in lab)
            prd = sum(p == c for _, p in lab)
            f1 += sup * (2 * tp / (sup + prd) if sup + prd else 0.0)
        out[year] = (len(rs), rmse, acc, f1 / len(lab))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_walk_forward_matches_by_hand(spark, scale):
    root = sf_dir(scale)
    want = _walk_forward_by_hand(root)
    got = {r.year: r for r in teams.team_goal_walk_forward(spark, root).collect()}
    assert set(got) == set(want)
    for y, (n, rmse, acc, f1) in want.items():
        r = got[y]
        assert r.rows == n
        assert r.rmse == pytest.approx(rmse, abs=1e-9)
        assert r.accuracy == pytest.approx(acc, abs=1e-9)
        assert r.weighted_f1 == pytest.approx(f1, abs=1e-9)


def test_places_beyond_the_round_of_16_need_a_large_group(spark):
    ranks = spark.range(1, 50).select(
        teams._quota_label(F.col("id"), F.lit(47)).alias("small"), teams._quota_label(F.col("id"), F.lit(49)).alias("large"))
    small, large = zip(*ranks.collect())
    assert small[15] == large[15] == "roundof16" and set(small[16:]) == {"group"}
    assert set(large[16:32]) == {"roundof32"} and set(large[32:]) == {"group"}
