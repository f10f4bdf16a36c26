import pytest
from pyspark.sql import functions as F

from foldsafe.plans import health_submission

from .conftest import assert_same_rows, sf_dir


def test_health_labels_match_sql_and_files(spark, tmp_path):
    root = sf_dir("sf0.01")
    labels = health_submission.publish_health_submission(spark, root, f"{tmp_path}/run")
    assert_same_rows(labels, health_submission.PUBLISH_HEALTH_SUBMISSION_SQL, root, ["variant", "id"])
    for variant in health_submission.VARIANTS:
        (file,) = (tmp_path / "run" / variant).glob("*.csv")
        want = labels.filter(F.col("variant") == variant).orderBy("id").collect()
        assert file.read_text().splitlines() == ["id,health_condition", *[f"{r.id},{r.health_condition}" for r in want]]
