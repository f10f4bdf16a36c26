from foldsafe.plans import stacking

from .conftest import sf_dir


def test_stack_builds_its_rows_once(spark):
    """Scores come from stored rows; none of the six models goes back to the archive."""
    scores = stacking.stack_meta_model(spark, sf_dir("sf0.01"))
    assert not scores.inputFiles()
    assert scores.count() == scores.select("split", "id").distinct().count() > 0
    assert scores.filter("score BETWEEN 0 AND 1").count() == scores.count()
