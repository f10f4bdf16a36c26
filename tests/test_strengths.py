import numpy as np
import pytest

from foldsafe.plans import strengths

from .conftest import duck, sf_dir

SCORELINES_SQL = """
SELECT confederation_name, home_team_code, away_team_code, home_team_score, away_team_score,
       sum(exp(-0.00035 * (DATE '2022-12-31' - match_date))) AS w
FROM match_results WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL AND match_date <= DATE '2022-12-31'
GROUP BY ALL
"""


def _arrays(pdf):
    teams = sorted(set(pdf.home_team_code) | set(pdf.away_team_code))
    pos = {t: i for i, t in enumerate(teams)}
    return (teams, pdf.home_team_code.map(pos).to_numpy(), pdf.away_team_code.map(pos).to_numpy(),
            pdf.home_team_score.to_numpy(float), pdf.away_team_score.to_numpy(float), pdf.w.to_numpy(float))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    # Made-up scorelines of four teams, low scores included so every correction term is used.
    n, m = 4, 40
    hi, ai = rng.integers(0, n, m), rng.integers(0, n, m)
    x, y, w = rng.integers(0, 3, m).astype(float), rng.integers(0, 3, m).astype(float), rng.uniform(0.2, 1.0, m)
    theta = rng.normal(0, 0.3, 2 * n + 2)
    theta[-1] = 0.1
    f0, g = strengths._objective(theta, hi, ai, x, y, w, n)
    for i in range(len(theta)):
        e = np.zeros_like(theta)
        e[i] = 1e-6
        fd = (strengths._objective(theta + e, hi, ai, x, y, w, n)[0] - strengths._objective(theta - e, hi, ai, x, y, w, n)[0]) / 2e-6
        assert g[i] == pytest.approx(fd, rel=1e-4, abs=1e-5)


def test_fit_is_the_minimiser(spark):
    root = sf_dir("sf0.01")
    pdf = duck(root).execute(SCORELINES_SQL).fetch_df()
    got = {(r.confederation_name, r.team_code): r for r in strengths.dixon_coles_strengths(spark, root).collect()}
    for conf, part in pdf.groupby("confederation_name"):
        teams, hi, ai, x, y, w = _arrays(part)
        n = len(teams)
        lo, up = strengths._bounds(n)
        fun = lambda t: strengths._objective(t, hi, ai, x, y, w, n)
        other = strengths.minimise(fun, np.random.default_rng(1).uniform(-0.5, 0.5, 2 * n + 2), lo, up)
        pg = np.clip(other - fun(other)[1], lo, up) - other
        assert np.max(np.abs(pg)) < 1e-4
        att = other[:n] - other[:n].mean()
        for i, t in enumerate(teams):
            r = got[(conf, t)]
            assert r.att == pytest.approx(att[i], abs=1e-3)
            assert r["def"] == pytest.approx(other[n + i], abs=1e-3)
            assert r.gamma == pytest.approx(other[2 * n], abs=1e-3) and r.rho == pytest.approx(other[2 * n + 1], abs=1e-3)


def test_grids_are_normalised(spark):
    root = sf_dir("odd")
    rows = strengths.scoreline_probabilities(spark, root).collect()
    fixtures = {r[0] for r in duck(root).execute("""SELECT match_id FROM match_results WHERE match_date > DATE '2026-06-10'
        AND home_team_score IS NULL AND away_team_score IS NULL""").fetchall()}
    per = {}
    for r in rows:
        per.setdefault(r.match_id, []).append(r)
    assert set(per) == fixtures
    for cells in per.values():
        assert len(cells) == 81 and {(c.home_goals, c.away_goals) for c in cells} == {(i, j) for i in range(9) for j in range(9)}
        assert sum(c.probability for c in cells) == pytest.approx(1.0, abs=1e-9)
