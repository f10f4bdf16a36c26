"""Jobs of the exam-score regression task (exam_train): structured features, plain folds,
fold-local clipping and quantile transforms, and target association."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scalar as fx
from ..functions.hashing import hash_sql
from ..operators import encoders as enc
from ..operators import splits
from ..sources.tables import EXAM_CATEGORICAL, EXAM_NUMERIC, EXAM_TARGET, load

SEED = 42
CLIP_COLS = ["study_hours", "class_attendance", "sleep_hours"]


def exam_structured_features(spark: SparkSession, root: str) -> DataFrame:
    """Study-per-sleep ratio, weighted effort, threshold flags and pairwise products."""
    df = load(spark, root, "exam_train")
    high = fx.threshold_flag(F.col("study_hours") >= 6)
    good = fx.threshold_flag(F.col("class_attendance").between(80, 100))
    return df.select(
        "id",
        fx.safe_ratio(F.col("study_hours"), F.col("sleep_hours"), offset=1.0).alias("study_per_sleep"),
        fx.linear_combination({"study_hours": 1.0, "class_attendance": 0.1}).alias("effort"),
        high.alias("high_study"),
        good.alias("good_attend"),
        fx.threshold_flag((high == 1) & (good == 1)).alias("both"),
        *fx.pairwise_products(["study_hours", "class_attendance", "sleep_hours"], ["p_sa", "p_ss", "p_as"]),
    )


EXAM_STRUCTURED_FEATURES_SQL = """
SELECT id, study_hours / (sleep_hours + 1) AS study_per_sleep, 0 + 1.0 * study_hours + 0.1 * class_attendance AS effort,
       CASE WHEN study_hours >= 6 THEN 1 ELSE 0 END AS high_study,
       CASE WHEN class_attendance BETWEEN 80 AND 100 THEN 1 ELSE 0 END AS good_attend,
       CASE WHEN study_hours >= 6 AND class_attendance BETWEEN 80 AND 100 THEN 1 ELSE 0 END AS both,
       study_hours * class_attendance AS p_sa, study_hours * sleep_hours AS p_ss, class_attendance * sleep_hours AS p_as
FROM exam_train
"""


def kfold_assign(spark: SparkSession, root: str, k: int = 3, seed: int = SEED, shuffle: bool = True) -> DataFrame:
    """Unstratified folds: shuffled by seed and id, or by id order when ``shuffle`` is false."""
    return splits.kfold(load(spark, root, "exam_train"), "id", k, seed, shuffle)


KFOLD_ASSIGN_SQL = f"""
SELECT id, CAST((row_number() OVER (ORDER BY {hash_sql(SEED, 'id')}, id) - 1) % 3 AS INTEGER) AS fold FROM exam_train
"""


def kfold_by_id_order(spark: SparkSession, root: str) -> DataFrame:
    """Unshuffled three folds: the row's position in id order, modulo 3."""
    return kfold_assign(spark, root, shuffle=False)


KFOLD_BY_ID_ORDER_SQL = "SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) % 3 AS INTEGER) AS fold FROM exam_train"


def _mod_folds(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "exam_train").withColumn("fold", F.pmod(F.col("id"), F.lit(5)).cast("int"))


def sigma_clip(spark: SparkSession, root: str) -> DataFrame:
    """Clip to the other folds' mean +- 3 sample standard deviations (folds id mod 5)."""
    rows = _mod_folds(spark, root)
    clipped = enc.sigma_clip_by_fold(rows, CLIP_COLS, "fold", list(range(5)))
    return clipped.select("id", *CLIP_COLS)


SIGMA_CLIP_SQL = """
WITH r AS (SELECT *, id % 5 AS fold FROM exam_train),
m AS (SELECT f.fold, """ + ", ".join(
    f"avg(t.{c}) AS mu_{c}, stddev_samp(t.{c}) AS sd_{c}" for c in CLIP_COLS
) + """ FROM (SELECT DISTINCT fold FROM r) f JOIN r t ON t.fold <> f.fold GROUP BY f.fold)
SELECT r.id, """ + ", ".join(
    f"least(greatest(r.{c}, mu_{c} - 3 * sd_{c}), mu_{c} + 3 * sd_{c}) AS {c}" for c in CLIP_COLS
) + " FROM r JOIN m USING (fold)"


def quantile_transform(spark: SparkSession, root: str) -> DataFrame:
    """Uniform (mid-rank share among other-fold values) and Gaussian scores per feature."""
    rows = _mod_folds(spark, root)
    return enc.quantile_transform_by_fold(rows, "id", CLIP_COLS, "fold", list(range(5)))


def target_association(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each DOUBLE feature with the score, and the mean score per stored
    category value."""
    df = load(spark, root, "exam_train")
    corr = df.agg(*[F.corr(c, EXAM_TARGET).alias(f"c_{c}") for c in EXAM_NUMERIC],
                  *[F.count(F.when(F.col(c).isNotNull() & F.col(EXAM_TARGET).isNotNull(), 1)).alias(f"n_{c}") for c in EXAM_NUMERIC])
    corr_rows = corr.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit("correlation").alias("kind"), F.lit(None).cast("string").alias("value"),
                                     F.col(f"n_{c}").alias("rows"), F.col(f"c_{c}").alias("stat")) for c in EXAM_NUMERIC])).alias("r")
    ).select("r.*")
    long = enc.long_categories(df, EXAM_CATEGORICAL, keep=[EXAM_TARGET])
    cat_rows = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"), F.avg(EXAM_TARGET).alias("stat")).select(
        "feature", F.lit("category_mean").alias("kind"), "value", "rows", "stat"
    )
    return corr_rows.unionByName(cat_rows).select("feature", "kind", "value", F.col("rows").cast("long"), "stat")


TARGET_ASSOCIATION_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS feature, 'correlation' AS kind, NULL AS value, count(*) AS rows, corr({c}, exam_score) AS stat FROM exam_train" for c in EXAM_NUMERIC]
    + [f"SELECT '{c}', 'category_mean', {c}, count(*), avg(exam_score) FROM exam_train GROUP BY {c}" for c in EXAM_CATEGORICAL]
)
