"""NaN and missing scores in blends, and an archive stored as a folder of part files."""

import math

from pyspark.sql import functions as F

from foldsafe.operators.blending import logit
from foldsafe.plans import scores
from foldsafe.sources.tables import SCHEMAS
from foldsafe.streaming.archive import resume_score_archive
from tests.conftest import sf_dir


def test_logit_keeps_nan(spark):
    row = spark.range(1).select(logit(F.lit(float("nan"))).alias("nan"), logit(F.lit(None).cast("double")).alias("none"), logit(F.lit(0.5)).alias("half")).first()
    assert math.isnan(row.nan) and row.none is None and row.half == 0


def test_blends_keep_rows_with_a_nan_score(spark, tmp_path):
    names = list(scores.BLEND_WEIGHTS)
    given = {1: [0.5] * len(names), 2: [math.nan] + [0.5] * (len(names) - 1), 3: [0.5] * (len(names) - 1)}  # made up for this test
    rows = [(10 * i + j, "usage", name, 0, 0, "oof", i, value, None, None)
            for i, values in given.items() for j, (name, value) in enumerate(zip(names, values))]
    frame = spark.createDataFrame(rows, "score_id long, task string, model string, seed int, fold int, split string, id long, score double, proba array<double>, archived_at timestamp")
    frame = frame.withColumn("archived_at", F.timestamp_seconds(F.col("score_id")).cast(SCHEMAS["model_scores"]["archived_at"].dataType))
    frame.write.parquet(f"{tmp_path}/model_scores.parquet")
    for blend in (scores.weighted_blend, scores.logit_blend):
        got = {row.id: row.blend for row in blend(spark, str(tmp_path)).collect()}
        assert set(got) == {1, 2} and abs(got[1] - 0.5) < 1e-9 and math.isnan(got[2])


def test_archive_folder_is_ingested_like_a_file(spark, tmp_path):
    spark.read.parquet(f"{sf_dir()}/model_scores.parquet").repartition(3).write.parquet(f"{tmp_path}/in/model_scores.parquet")
    from_folder = resume_score_archive(spark, f"{tmp_path}/in", f"{tmp_path}/a")
    from_file = resume_score_archive(spark, sf_dir(), f"{tmp_path}/b")
    assert from_folder.count() == from_file.count() > 0
    assert from_folder.select("task", "model", "seed", "split", "id", "versions").exceptAll(
        from_file.select("task", "model", "seed", "split", "id", "versions")).isEmpty()
