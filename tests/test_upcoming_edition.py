from collections import Counter

import pytest

from foldsafe.plans import teams, upcoming_edition

from .conftest import duck, sf_dir

LABELS = {0: "group", 2: "roundof16", 3: "qf", 4: "sf", 5: "runnerup", 6: "champion"}


def weighted_f1(pairs):
    total = 0.0
    for label in {x for pair in pairs for x in pair}:
        hits, true, said = (sum(test) for test in zip(*[(t == p == label, t == label, p == label) for t, p in pairs]))
        total += true * 2 * hits / (true + said)
    return total / len(pairs)


def by_hand(root):
    rows = duck(root).execute(f"SELECT season_id, country, team_code, confederation_name, year, total_goals, stage_rank FROM {teams._RANKED_SEASONS_SQL}").fetchall()
    past = {}
    for _, _, team, pool, year, goals, rank in sorted(rows, key=lambda r: r[4]):
        if goals is not None and rank is not None:
            past.setdefault((team, pool), []).append((year, LABELS[int(rank)], rank))

    def predict(rule, row):
        seen = [x for x in past.get((row[2], row[3]), []) if x[0] < row[4]]
        if not seen or rule == "group":
            return "group"
        if rule == "mode":
            counts = Counter(label for _, label, _ in seen)
            return min(counts, key=lambda label: (-counts[label], label))
        return seen[-1][1] if rule == "last" else max(seen, key=lambda x: x[2])[1]

    score = {}
    for rule in ("group", "last", "mode", "best"):
        years = [[(LABELS[int(row[6])], predict(rule, row)) for row in rows if row[4] == year and row[6] is not None] for year in (2010, 2014, 2018, 2022)]
        score[rule] = sum(map(weighted_f1, filter(None, years))) / len(list(filter(None, years)))
    best = max(score, key=score.get)
    return best, {row[0]: (row[1], predict(best, row)) for row in rows if row[4] == 2026}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_by_hand(spark, scale, tmp_path):
    root = sf_dir(scale)
    best, wanted = by_hand(root)
    rows = upcoming_edition.upcoming_edition_forecast(spark, root, out_dir=f"{tmp_path}/run").collect()
    assert {row.season_id: (row.country, row.stage) for row in rows} == wanted and {row.rule for row in rows} == {best}
    assert all(row.pred_goals >= 0 for row in rows)
    stored = spark.read.option("header", True).csv(f"{tmp_path}/run/forecast")
    assert stored.count() == len(rows) and stored.columns == ["season_id", "country", "pred_goals", "stage", "rule"]


def test_most_frequent_stage_breaks_ties_by_name(spark):
    """Made-up histories."""
    rows = spark.createDataFrame([([0.0, 6.0, 2.0],), ([2.0, 2.0, 6.0],), ([],), ([4.0, 3.0, 4.0, 3.0],)], "stage_ranks array<double>")
    assert [row[0] for row in rows.select(upcoming_edition.stage_rules()["mode"]).collect()] == ["champion", "roundof16", "group", "qf"]
