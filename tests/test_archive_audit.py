import datetime

import pytest

from foldsafe.plans import archive_audit
from foldsafe.sources.archive import current_rows
from foldsafe.sources.tables import SCHEMAS

from .conftest import assert_same_rows, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, scale):
    root = sf_dir(scale)
    assert_same_rows(archive_audit.score_archive_audit(spark, root), archive_audit.SCORE_ARCHIVE_AUDIT_SQL, root,
                     ["task", "model", "seed", "part"])


def test_current_row_is_the_newest_and_then_the_largest_id(spark):
    at = datetime.datetime(2026, 3, 29, 2, 30, 0, 1)
    later = at + datetime.timedelta(microseconds=1)
    rows = [(9, "usage", "m", 0, 0, "oof", 1, 0.1, None, at), (2, "usage", "m", 0, 0, "oof", 1, None, None, later),
            (3, "usage", "m", 0, 0, "oof", 2, 0.3, None, at), (4, "usage", "m", 0, 0, "oof", 2, 0.4, None, at)]
    scores = spark.createDataFrame(rows, SCHEMAS["model_scores"]).drop("proba")
    current = current_rows(scores, with_versions=True)
    assert sorted((r.id, r.score_id, r.score, r.versions) for r in current.collect()) == [(1, 2, None, 2), (2, 4, 0.4, 2)]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
