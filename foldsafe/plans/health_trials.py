"""Trials on the three-class health task: does it help to learn from confidently predicted test rows, or
to weight training rows towards the test population?

Every fit prepares its own inputs: category lists, medians and scales come from the rows that it is
fitted on, so held-out rows reach neither an encoder nor a classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import splits
from ..operators.blending import argmax_index
from ..session import checkpoint_root, run_folder
from ..sources.reports import write_report
from ..sources.tables import HEALTH_CATEGORICAL, HEALTH_CLASSES, HEALTH_NUMERIC, HEALTH_TARGET, load
from .health_models import density_ratios

SEED = 42
K = len(HEALTH_CLASSES)
PSEUDO_FOLDS, SHIFT_FOLDS = 5, 3
CONFIDENCE, PSEUDO_WEIGHT = 0.99, 0.25
DROPPED_FEATURES = 4


def trial_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Health rows with tidy categories, NULL ones as a value of their own, and ``y``, the class index."""
    tidy = [F.coalesce(F.lower(F.trim(c)), F.lit("missing")).alias(c) for c in HEALTH_CATEGORICAL]
    rows = load(spark, root, name, nan_as_null=True)
    label = F.col(HEALTH_TARGET) if HEALTH_TARGET in rows.columns else F.lit(None).cast("string")
    index = F.array_position(F.array(*[F.lit(c) for c in HEALTH_CLASSES]), label) - 1
    return rows.select("id", *HEALTH_NUMERIC, *tidy, index.cast("double").alias("y"))


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Rows with weight ``n / (3 * n_class)`` over these rows; the class counts are three rows."""
    counts = rows.groupBy("y").agg(F.count(F.lit(1)).alias("_of_class"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.join(F.broadcast(counts), "y").withColumn("weight", total / (K * F.col("_of_class"))).drop("_of_class")


def fit_classifier(rows: DataFrame, drop: Sequence[str] = ()) -> PipelineModel:
    """A multinomial logistic model on ``y`` and ``weight``, with inputs prepared from the same rows.

    A numeric column without any value has no median and is left out, like the columns in ``drop``.
    """
    present = rows.agg(*[F.count(c).alias(c) for c in HEALTH_NUMERIC]).first()
    numeric = [c for c in HEALTH_NUMERIC if c not in drop and present[c]]
    categorical = [c for c in HEALTH_CATEGORICAL if c not in drop]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_index" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in categorical], outputCols=[f"{c}_hot" for c in categorical], handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric], strategy="median"),
        VectorAssembler(inputCols=[*[f"{c}_filled" for c in numeric], *[f"{c}_hot" for c in categorical]], outputCol="features"),
        LogisticRegression(labelCol="y", weightCol="weight", family="multinomial", regParam=1e-3, maxIter=60),
    ]
    return Pipeline(stages=stages).fit(rows)


def class_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``proba``, one value for each class; a class that the fit never saw has probability 0."""
    known = vector_to_array("probability")
    return model.transform(rows).withColumn("proba", F.transform(
        F.sequence(F.lit(1), F.lit(K)), lambda j: F.coalesce(F.try_element_at(known, j), F.lit(0.0)))).select(*rows.columns, "proba")


def _balanced_accuracy(scored: DataFrame) -> float:
    hit = (argmax_index(F.col("proba")) == F.col("y")).cast("double")
    return scored.groupBy("y").agg(F.avg(hit).alias("recall")).agg(F.avg("recall")).first()[0]


def with_pseudo_labels(train: DataFrame, test: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """The training rows plus the test rows that the model is sure of, and those test rows alone."""
    sure = class_probabilities(model, test).filter(F.array_max("proba") > CONFIDENCE)
    added = sure.withColumn("y", argmax_index(F.col("proba")).cast("double")).withColumn("weight", F.lit(PSEUDO_WEIGHT)).select(*train.columns)
    added = added.checkpoint()  # counted, then fitted on
    return train.unionByName(added), added


def pseudo_label_trial(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per fold, the balanced accuracy of a classifier before and after it also learns from test rows that it
    predicts with a probability above 0.99; fold -1 sums the counts and averages the rest.

    Also fits on all training rows the same way and writes a label for every test row.
    """
    out_dir = out_dir or run_folder(spark, "pseudo_label_trial")
    checkpoint_root(spark)
    train = trial_rows(spark, root, "health_train")
    folds = splits.stratified_kfold(load(spark, root, "health_train"), "id", HEALTH_TARGET, PSEUDO_FOLDS, SEED)
    train = train.join(folds, "id").checkpoint()
    test = trial_rows(spark, root, "health_test").withColumn("fold", F.lit(-1)).checkpoint()

    def trial(fold: int) -> tuple[int, int, int, float, float]:
        fitted, held_out = balanced_weights(train.filter(F.col("fold") != fold)), train.filter(F.col("fold") == fold)
        base = fit_classifier(fitted)
        both, added = with_pseudo_labels(fitted, test, base)
        count, score = added.count(), _balanced_accuracy(class_probabilities(base, held_out))
        again = _balanced_accuracy(class_probabilities(fit_classifier(both), held_out)) if count else score
        return fold, held_out.count(), count, score, again

    def publish() -> None:
        fitted = balanced_weights(train)
        both, _ = with_pseudo_labels(fitted, test, fit_classifier(fitted))
        label = F.element_at(F.array(*[F.lit(c) for c in HEALTH_CLASSES]), argmax_index(F.col("proba")) + 1)
        class_probabilities(fit_classifier(both), test).select("id", label.alias(HEALTH_TARGET)).write.parquet(f"{out_dir}/labels")

    with ThreadPoolExecutor(max_workers=PSEUDO_FOLDS + 1) as pool:
        published = pool.submit(publish)
        rows = list(pool.map(trial, range(PSEUDO_FOLDS)))
        published.result()
    result = spark.createDataFrame(rows, "fold int, valid_rows long, pseudo_rows long, base_score double, augmented_score double")
    result = result.withColumn("gain", F.when(F.col("pseudo_rows") > 0, F.col("augmented_score") - F.col("base_score")).otherwise(0.0))
    means = [F.avg(c).alias(c) for c in ("base_score", "augmented_score", "gain")]
    return result.unionByName(result.agg(F.lit(-1).alias("fold"), *[F.sum(c).alias(c) for c in ("valid_rows", "pseudo_rows")], *means))


def shift_correction_trial(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold scores of three fits: equal weights, weights towards the test population, and without the
    four features that tell training from test rows best.

    Writes the weight of every training row, and a report of how well the tables can be told apart.
    """
    out_dir = out_dir or run_folder(spark, "shift_correction_trial")
    ratios, importance, auc = density_ratios(spark, root)
    ratios.select("id", "weight").write.parquet(f"{out_dir}/weights")
    shifted = [name for name, _ in sorted(importance.items(), key=lambda item: (-item[1], item[0]))[:DROPPED_FEATURES]]
    write_report(spark.createDataFrame([(auc, shifted)], "auc double, dropped array<string>"), f"{out_dir}/report")
    folds = splits.stratified_kfold(load(spark, root, "health_train"), "id", HEALTH_TARGET, SHIFT_FOLDS, SEED)
    weights = spark.read.parquet(f"{out_dir}/weights").withColumnRenamed("weight", "ratio")
    train = trial_rows(spark, root, "health_train").join(folds, "id").join(weights, "id").checkpoint()
    variants = {"standard": (F.lit(1.0), ()), "weighted": (F.col("ratio"), ()), "drop_shifted": (F.lit(1.0), shifted)}

    def scored(job: tuple[str, int]) -> DataFrame:
        variant, fold = job
        weight, drop = variants[variant]
        rows = train.withColumn("weight", weight)
        model = fit_classifier(rows.filter(F.col("fold") != fold), drop)
        return class_probabilities(model, rows.filter(F.col("fold") == fold)).select(
            F.lit(variant).alias("variant"), "ratio", "y", argmax_index(F.col("proba")).alias("predicted"))

    with ThreadPoolExecutor(max_workers=SHIFT_FOLDS) as pool:
        parts = list(pool.map(scored, [(variant, fold) for variant in variants for fold in range(SHIFT_FOLDS)]))
    hit = F.col("y") == F.col("predicted")
    f1 = [F.coalesce(F.try_divide(2.0 * F.count_if(hit & (F.col("y") == j)), F.count_if(F.col("y") == j) + F.count_if(F.col("predicted") == j)), F.lit(0.0))
          for j in range(K)]
    return reduce(DataFrame.unionAll, parts).groupBy("variant").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(hit.cast("double")).alias("accuracy"),
        (F.sum(F.when(hit, F.col("ratio")).otherwise(0.0)) / F.sum("ratio")).alias("weighted_accuracy"), (sum(f1[1:], f1[0]) / K).alias("macro_f1"))
