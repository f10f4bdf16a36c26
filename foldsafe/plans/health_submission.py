"""Publishing labels of the three-class health task: blend, correct for the class priors, validate, write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blending import corrected_scores
from ..operators.joins import with_constants
from ..session import checkpoint_root, run_folder
from ..sources.archive import current_scores
from ..sources.reports import write_report, write_single_csv
from ..sources.tables import HEALTH_CLASSES, HEALTH_TARGET, load
from .decisions import HEALTH_MODELS, log_priors
from .scores import CURRENT_SQL

# Strength of the prior correction in each published variant.
VARIANTS = {"robust_prior": 1.0, "raw_blend": 0.0, "alpha_095": 0.95, "alpha_105": 1.05}
TIE = 1e-9


def publish_health_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(variant, id, health_condition)`` for every row of the test table, and one CSV file per variant.

    A row's probabilities are the mean over the models whose vector is complete. Nothing is written if
    a test row has no vector or a label is unknown in training. Labels are checkpointed first, so
    that the validated rows are the written ones. A report holds the label shares per variant.
    """
    out_dir = out_dir or run_folder(spark, "health_submission")
    vectors = current_scores(load(spark, root, "model_scores"), "health", models=HEALTH_MODELS, splits=["test"], seeds=[0]).filter(
        F.forall("proba", lambda p: p.isNotNull() & ~F.isnan(p)))
    mean = vectors.groupBy("id").agg(F.array(*[F.avg(F.get("proba", F.lit(j))) for j in range(len(HEALTH_CLASSES))]).alias("p"))
    rows = with_constants(load(spark, root, "health_test").select("id").join(mean, "id", "left"), log_priors(spark, root))

    scored = rows.select("id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("variant"), corrected_scores(F.col("p"), F.col("log_prior"), alpha).alias("scores"))
        for name, alpha in VARIANTS.items()])).alias("v")).select("id", "v.*")
    best = F.array_position(F.transform("scores", lambda s: s >= F.array_max("scores") - TIE), True)
    label = F.get(F.array(*[F.lit(c) for c in HEALTH_CLASSES]), best.cast("int") - 1)
    checkpoint_root(spark)
    labels = scored.select("variant", "id", label.alias(HEALTH_TARGET)).checkpoint()

    known = [r[0] for r in load(spark, root, "health_train").select(HEALTH_TARGET).distinct().collect()]
    invalid = labels.filter(~F.coalesce(F.col(HEALTH_TARGET).isin(known), F.lit(False))).count()
    if invalid:
        raise ValueError(f"submission invalid: {invalid} labels are missing or unknown in training")
    for name in VARIANTS:
        write_single_csv(labels.filter(F.col("variant") == name), "id", f"{out_dir}/{name}", ["id", HEALTH_TARGET])
    counts = labels.groupBy("variant").pivot(HEALTH_TARGET, HEALTH_CLASSES).count().fillna(0)
    total = sum(F.col(f"`{c}`") for c in HEALTH_CLASSES)
    write_report(counts.select("variant", *[(F.col(f"`{c}`") / total).alias(c) for c in HEALTH_CLASSES]), f"{out_dir}/report")
    return labels


PUBLISH_HEALTH_SUBMISSION_SQL = f"""
WITH c AS {CURRENT_SQL},
v AS (SELECT id, [avg(proba[1]), avg(proba[2]), avg(proba[3])] AS p FROM c
      WHERE task = 'health' AND seed = 0 AND split = 'test' AND model IN ('h_lgbm', 'h_xgb', 'h_cat', 'h_mlp')
        AND len(list_filter(proba, lambda x: x IS NOT NULL AND NOT isnan(x))) = 3 GROUP BY id),
l AS (SELECT [ln(avg((health_condition = 'at-risk')::INT)), ln(avg((health_condition = 'fit')::INT)),
              ln(avg((health_condition = 'unhealthy')::INT))] AS lp FROM health_train),
s AS (SELECT variant, id, [ln(greatest(p[1], 1e-12)) - alpha * lp[1], ln(greatest(p[2], 1e-12)) - alpha * lp[2],
                           ln(greatest(p[3], 1e-12)) - alpha * lp[3]] AS s
      FROM health_test JOIN v USING (id), l,
           (VALUES ('robust_prior', 1.0), ('raw_blend', 0.0), ('alpha_095', 0.95), ('alpha_105', 1.05)) a(variant, alpha))
SELECT variant, id, CASE WHEN s[1] >= list_max(s) - 1e-9 THEN 'at-risk' WHEN s[2] >= list_max(s) - 1e-9 THEN 'fit'
                         ELSE 'unhealthy' END AS health_condition FROM s
"""
