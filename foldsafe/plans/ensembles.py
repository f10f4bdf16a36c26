"""Comparison of ways to combine the component models of the binary task, all on the same rows.

Learned combiners are nested: an out-of-fold row is scored by a fit on the other folds, a holdout row by a fit
on all out-of-fold rows. Holdout labels are joined only when the scores are written, so no fit can see them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as mx
from ..operators.blending import logit, optimize_simplex_weights, weighted_sum
from ..operators.ordering import rank_normalize
from ..session import checkpoint_root, run_folder
from ..sources.tables import USAGE_TARGET, load
from .scores import USAGE_COMPONENTS, assemble_meta_features

SEED = 42
Combiner = Callable[[DataFrame, DataFrame], DataFrame]


def rank_average(rows: DataFrame, models: Sequence[str]) -> DataFrame:
    """``(split, id, score)``: the mean of the models' ranks within the split."""
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("value")) for m in models])
    long = rows.select("split", "id", F.explode(pairs).alias("pair")).select("split", "id", "pair.*")
    # Average ranks are whole or half numbers, so sums of doubled ranks are exact and equal means stay equal.
    size = rows.groupBy("split").agg(F.count(F.lit(1)).alias("size"))
    doubled = rank_normalize(long, "value", ["split", "model"]).join(F.broadcast(size), "split")
    total = F.sum(F.rint(2 * F.col("rank") * F.col("size")).cast("long"))
    return doubled.groupBy("split", "id").agg((total / (2 * len(models) * F.max("size"))).alias("score"))


def constrained_blend(models: Sequence[str]) -> Combiner:
    """Weights of at least 0 that sum to 1 and give the true labels the highest likelihood."""

    def combine(fit: DataFrame, apply: DataFrame) -> DataFrame:
        of_truth = [F.when(F.col("label") == 1, F.col(m)).otherwise(1 - F.col(m)).alias(m) for m in models]
        weights, _ = optimize_simplex_weights(fit.select(F.lit(1.0).alias("weight"), *of_truth), list(models), "weight")
        return apply.select("split", "id", weighted_sum([F.col(m) for m in models], [float(w) for w in weights]).alias("score"))

    return combine


def stacked(inputs: dict[str, F.Column], learner: LogisticRegression | GBTClassifier) -> Combiner:
    """A classifier on named inputs."""

    def combine(fit: DataFrame, apply: DataFrame) -> DataFrame:
        prepared = [rows.select("*", *[x.alias(name) for name, x in inputs.items()]) for rows in (fit, apply)]
        model = Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="features"), learner]).fit(prepared[0])
        return model.transform(prepared[1]).select("split", "id", F.element_at(vector_to_array("probability"), 2).alias("score"))

    return combine


def learned_methods(models: Sequence[str]) -> dict[str, Combiner]:
    scores = {f"score_{m}": F.col(m) for m in models}
    products = {f"{a}_x_{b}": F.col(a) * F.col(b) for a, b in combinations(models, 2)}
    return {
        "constrained_blend": constrained_blend(models),
        "logistic_stack": stacked(scores, LogisticRegression(regParam=1e-4, maxIter=100)),
        "product_stack": stacked(scores | products, GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.1, subsamplingRate=0.7, seed=SEED)),
    }


def nested_scores(combine: Combiner, oof: DataFrame, holdout: DataFrame, folds: Sequence[int]) -> list[DataFrame]:
    """Scores of every fold by a fit on the others, and of the holdout by a fit on all folds."""
    jobs = [(oof.filter(F.col("fold") != f), oof.filter(F.col("fold") == f)) for f in folds] + [(oof, holdout)]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return list(pool.map(lambda job: combine(*job), jobs))


def compare_ensemble_methods(spark: SparkSession, root: str, out_dir: str | None = None, models: Sequence[str] = USAGE_COMPONENTS) -> DataFrame:
    """ROC AUC of five ensembles on out-of-fold and holdout rows that all models scored, and what each gains on the
    holdout over the best single model. Writes the scores of every method and model."""
    out_dir = out_dir or run_folder(spark, "ensemble_methods")
    checkpoint_root(spark)
    meta = assemble_meta_features(spark, root, models).filter(F.col("split").isin("oof", "holdout"))
    whole = reduce(lambda a, b: a & b, [F.col(f"pred_{m}").isNotNull() & ~F.isnan(f"pred_{m}") for m in models])
    labels = load(spark, root, "usage_train").select("id", F.col(USAGE_TARGET).cast("double").alias("label"))
    rows = meta.filter(whole).join(labels, "id", "left_semi").select("split", "id", "fold", *[F.col(f"pred_{m}").alias(m) for m in models]).checkpoint()
    oof, holdout = rows.filter("split = 'oof'").join(labels, "id").checkpoint(), rows.filter("split = 'holdout'")
    folds = sorted(row.fold for row in oof.select("fold").distinct().collect())

    mean_logit = weighted_sum([logit(F.col(m)) for m in models], [1 / len(models)] * len(models))
    parts = {m: [rows.select("split", "id", F.col(m).alias("score"))] for m in models}
    parts |= {"rank_average": [rank_average(rows, models)], "logit_average": [rows.select("split", "id", mean_logit.alias("score"))]}
    parts |= {method: nested_scores(combine, oof, holdout, folds) for method, combine in learned_methods(models).items()}
    for method, scored in parts.items():
        reduce(DataFrame.unionAll, scored).write.parquet(f"{out_dir}/scores/method={method}")

    written = spark.read.parquet(f"{out_dir}/scores").join(labels, "id")
    aucs = mx.roc_auc(written, "label", "score", ["method", "split"])
    of = lambda split, column: F.max(F.when(F.col("split") == split, F.col(column)))
    table = aucs.groupBy("method").agg(*[F.coalesce(of(s, "rows"), F.lit(0)).alias(f"{s}_rows") for s in ("oof", "holdout")],
                                       *[of(s, "auc").alias(f"{s}_auc") for s in ("oof", "holdout")]).checkpoint()
    best_single = table.filter(F.col("method").isin(list(models))).agg(F.max("holdout_auc")).scalar()
    return table.filter(~F.col("method").isin(list(models))).withColumn("gain", F.col("holdout_auc") - best_single)
