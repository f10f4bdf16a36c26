"""Second-level and unsupervised jobs of the binary task: a cross-fitted logistic stack over
archived component scores, and per-fold k-means cluster features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blending import logit
from ..session import checkpoint_root
from ..sources.tables import USAGE_NUMERIC, USAGE_TARGET, load
from .scores import USAGE_COMPONENTS, assemble_meta_features
from .survey import _training_folds

FOLDS, SEED = 5, 42
N_CLUSTERS = 8


def _logistic_fit(train: DataFrame, inputs: list[str]):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=1e-3, maxIter=100),
    ]).fit(train)


def stack_meta_model(spark: SparkSession, root: str, models=USAGE_COMPONENTS) -> DataFrame:
    """Level-2 logistic model on the logits of the components' out-of-fold scores: cross-fitted
    over folds 0..4 for out-of-fold rows, refitted on all of them for holdout and test rows."""
    from pyspark.ml.functions import vector_to_array

    meta = assemble_meta_features(spark, root, models)
    eps = 1e-6
    inputs = [f"logit_{m}" for m in models]
    # NaN scores (written before a real score) count as missing, and missing ones as even odds: logit 0.
    score = lambda m: F.coalesce(F.when(~F.isnan(f"pred_{m}"), F.col(f"pred_{m}")), F.lit(0.5))
    logits = [logit(score(m), eps).alias(f"logit_{m}") for m in models]
    labels = load(spark, root, "usage_train").select("id", F.col(USAGE_TARGET).cast("double").alias("label"))
    checkpoint_root(spark)
    # Six fits and their scores read these rows, which take shuffles of the whole archive to build.
    frame = meta.select("split", "id", "fold", *logits).checkpoint()
    oof = frame.filter(F.col("split") == "oof").join(labels, "id").checkpoint()
    prob = vector_to_array("probability")[1].alias("score")

    def fold_scores(f):
        model = _logistic_fit(oof.filter(F.col("fold") != f), inputs)
        return model.transform(oof.filter(F.col("fold") == f)).select("split", "id", prob)

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = list(pool.map(fold_scores, range(FOLDS)))
    full = _logistic_fit(oof, inputs)
    rest = full.transform(frame.filter(F.col("split") != "oof")).select("split", "id", prob)
    out = rest
    for p in parts:
        out = out.unionByName(p)
    return out


def fit_clusters(rows: DataFrame, seed: int, k: int = N_CLUSTERS):
    """Median fill, standardisation and ``k`` k-means centres of the numeric survey answers, as one fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    filled = [f"{c}_filled" for c in USAGE_NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=USAGE_NUMERIC, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="_cluster"),
    ]).fit(rows)


def nearest_cluster(clusters) -> tuple[Column, Column]:
    """Number of the nearest centre and the distance to it, for rows that the fitted pipeline transformed."""
    from pyspark.ml.functions import vector_to_array

    # k centres of a few coordinates each: a constant of the expression, not data.
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in clusters.stages[-1].clusterCenters()])
    centre = F.element_at(centres, F.col("_cluster") + 1)
    squares = F.zip_with(vector_to_array("_scaled"), centre, lambda a, b: (a - b) * (a - b))
    return F.col("_cluster").cast("int"), F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def cluster_features(spark: SparkSession, root: str, k: int = N_CLUSTERS) -> DataFrame:
    """Nearest of ``k`` k-means centres and the distance to it for every training row, with
    median fill, standardisation and centres all fitted on the other folds."""
    train = load(spark, root, "usage_train", nan_as_null=True).select("id", *USAGE_NUMERIC)
    rows = train.join(_training_folds(spark, root), "id")

    def fold(f):
        clusters = fit_clusters(rows.filter(F.col("fold") != f), SEED + f, k)
        cluster, distance = nearest_cluster(clusters)
        return clusters.transform(rows.filter(F.col("fold") == f)).select("id", cluster.alias("cluster"), distance.alias("distance"))

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = list(pool.map(fold, range(FOLDS)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
