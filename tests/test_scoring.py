"""Scores of arriving survey rows."""

from pyspark.sql import functions as F

from foldsafe.operators import metrics as mx
from foldsafe.plans.survey import sealed_folds
from foldsafe.sources.tables import USAGE_FEATURES, load
from foldsafe.streaming import scoring

from .conftest import duck, sf_dir


def test_every_arriving_row_gets_one_score(spark, tmp_path):
    root = sf_dir("odd")
    rows = scoring.score_arriving_rows(spark, root, out_dir=f"{tmp_path}/run").collect()
    assert sorted(row.id for row in rows) == sorted(r[0] for r in duck(root).execute("SELECT id FROM usage_test").fetchall())
    assert all(0 <= row.score <= 1 for row in rows)


def test_holdout_rows_in_parts_and_after_a_restart(spark, tmp_path):
    """Sealed holdout rows arrive as a stream; one more row, made up without any known answer, comes after a stop."""
    root = sf_dir("sf0.01")
    train = load(spark, root, "usage_train").join(sealed_folds(spark, root).select("id", "split"), "id")
    scoring.save_model(train.filter("split = 'development'"), f"{tmp_path}/model")
    holdout, arriving = train.filter("split = 'holdout'"), f"{tmp_path}/arriving"
    features = holdout.select("id", *USAGE_FEATURES)
    features.repartition(3).write.parquet(arriving)

    def run():
        scoring.start_scoring(spark, arriving, f"{tmp_path}/model", f"{tmp_path}/run", files_per_batch=1).awaitTermination()
        return spark.read.schema(scoring.SCORES).parquet(f"{tmp_path}/run/scores")

    first = {row.id: row.score for row in run().collect()}
    unknown = [F.lit("never seen").alias(c) if t == "string" else F.lit(None).cast(t).alias(c) for c, t in features.dtypes if c != "id"]
    features.limit(1).select(F.lit(-1).cast("long").alias("id"), *unknown).write.mode("append").parquet(arriving)
    scores = run()
    found = {row.id: row.score for row in scores.collect()}
    assert scores.count() == len(found) == holdout.count() + 1 and 0 <= found.pop(-1) <= 1
    assert found == first
    auc = mx.roc_auc(scores.join(holdout.select("id", "addicted_label"), "id"), "addicted_label", "score").first()["auc"]
    assert auc > 0.7
