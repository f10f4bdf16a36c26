"""Completeness of the score archive: may a model run be blended, or does it lack or spoil predictions?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.archive import recency
from ..sources.tables import HEALTH_CLASSES, load

RUN = ["task", "model", "seed"]
PARTS = {"train": ["oof", "holdout"], "test": ["test"]}
SUM_TOLERANCE = 1e-5


def _valid() -> Column:
    """A survey score in [0, 1], or a vector of class shares in [0, 1] that add up to 1."""
    total = F.aggregate("proba", F.lit(0.0), lambda a, x: a + x)
    shares = (F.size("proba") == len(HEALTH_CLASSES)) & F.forall("proba", lambda x: x.between(0, 1)) & (F.abs(total - 1) <= SUM_TOLERANCE)
    return F.coalesce(F.when(F.col("task") == "usage", F.col("score").between(0, 1)).otherwise(shares), F.lit(False))


def score_archive_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unknown and invalid ids of every archived run, for its training and its test rows.

    Scores are judged before the shuffle, so only a flag per row travels, and one aggregate picks
    each id's current row in all splits.
    """
    scores = load(spark, root, "model_scores")
    newest = {s: F.max_by("valid", F.when(F.col("split") == s, F.col("recency"))) for splits in PARTS.values() for s in splits}
    current = scores.select(*RUN, "split", "id", _valid().alias("valid"), recency().alias("recency")).groupBy(*RUN, "id").agg(
        *[valid.alias(s) for s, valid in newest.items()])
    parts = [F.struct(F.lit(part).alias("part"), F.array_compact(F.array(*splits)).alias("valid")) for part, splits in PARTS.items()]
    archived = current.select(*RUN, "id", F.inline(F.array(*parts))).filter(F.size("valid") > 0)

    ids = reduce(DataFrame.unionByName, [
        load(spark, root, f"{task}_{part}").select(F.lit(task).alias("task"), F.lit(part).alias("part"), "id").distinct()
        for task in ("usage", "health") for part in PARTS])
    counted = archived.join(ids.withColumn("known", F.lit(True)), ["task", "part", "id"], "left").groupBy(*RUN, "part").agg(
        F.count("known").alias("found"), F.count_if(F.col("known").isNull()).alias("unknown_ids"),
        F.count_if(F.array_contains("valid", False)).alias("invalid_ids"))
    # One row per task and part, and one per run and part.
    expected = F.broadcast(ids.groupBy("task", "part").agg(F.count(F.lit(1)).alias("expected_ids")))
    runs = scores.select(*RUN).distinct().join(expected, "task")
    missing = F.col("expected_ids") - F.col("found")
    return runs.join(counted, [*RUN, "part"], "left").fillna(0, ["found", "unknown_ids", "invalid_ids"]).select(
        *RUN, "part", "expected_ids", missing.alias("missing_ids"), "unknown_ids", "invalid_ids",
        ((missing == 0) & (F.col("invalid_ids") == 0)).alias("usable"))


SCORE_ARCHIVE_AUDIT_SQL = """
WITH c AS (SELECT *, CASE WHEN split = 'test' THEN 'test' ELSE 'train' END AS part,
             coalesce(CASE WHEN task = 'usage' THEN score BETWEEN 0 AND 1 AND NOT isnan(score)
                  ELSE len(proba) = 3 AND len(list_filter(proba, lambda x: x BETWEEN 0 AND 1 AND NOT isnan(x))) = 3
                       AND abs(list_sum(proba) - 1) <= 1e-5 END, false) AS valid
           FROM model_scores
           QUALIFY row_number() OVER (PARTITION BY task, model, seed, split, id ORDER BY archived_at DESC, score_id DESC) = 1),
i AS (SELECT 'usage' AS task, 'train' AS part, id FROM usage_train UNION SELECT 'usage', 'test', id FROM usage_test
      UNION SELECT 'health', 'train', id FROM health_train UNION SELECT 'health', 'test', id FROM health_test),
e AS (SELECT task, part, count(*) AS expected_ids FROM i GROUP BY ALL),
r AS (SELECT DISTINCT task, model, seed, part, expected_ids FROM model_scores JOIN e USING (task)),
n AS (SELECT c.task, model, seed, c.part, count(DISTINCT i.id) AS found, count(DISTINCT c.id) FILTER (WHERE i.id IS NULL) AS unknown_ids,
             count(DISTINCT c.id) FILTER (WHERE NOT valid) AS invalid_ids
      FROM c LEFT JOIN i ON c.task = i.task AND c.part = i.part AND c.id = i.id GROUP BY ALL)
SELECT task, model, seed, part, expected_ids, expected_ids - coalesce(found, 0) AS missing_ids, coalesce(unknown_ids, 0) AS unknown_ids,
       coalesce(invalid_ids, 0) AS invalid_ids, expected_ids = coalesce(found, 0) AND coalesce(invalid_ids, 0) = 0 AS usable
FROM r LEFT JOIN n USING (task, model, seed, part)
"""
