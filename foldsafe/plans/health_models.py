"""Model jobs of the three-class health task and of train/test shift: class-weighted out-of-fold
forests on fold-local encodings, an adversarial train-versus-test classifier with importances,
and density-ratio weights from its out-of-fold odds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators import encoders as enc
from ..operators.encoders import fold_local_encodings
from ..operators import metrics as mx
from ..operators import splits
from ..session import checkpoint_root, run_folder, spread
from ..sources.archive import archive_predictions
from ..sources.tables import HEALTH_CATEGORICAL, HEALTH_CLASSES, HEALTH_NUMERIC, HEALTH_TARGET, load
from .health import neural_inputs

FOLDS, SEED = 5, 42
K = len(HEALTH_CLASSES)
MISSING_FILL = -1.0
ADV_FOLDS = 3
# Clip range of density ratios, before they are divided by their mean.
WEIGHT_CLIP = (0.25, 4.0)


def _coded(rows: DataFrame) -> DataFrame:
    """Category codes from one label-free vocabulary over all rows; NULL is code 0."""
    return enc.apply_codes(rows, enc.shared_vocabulary([rows], HEALTH_CATEGORICAL), HEALTH_CATEGORICAL, suffix="_code")


def health_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with stratified fold and class index, test rows with fold -1."""
    train = load(spark, root, "health_train", nan_as_null=True)
    test = load(spark, root, "health_test", nan_as_null=True)
    folds = splits.stratified_kfold(train, "id", HEALTH_TARGET, FOLDS, SEED)
    idx = (F.array_position(F.array(*[F.lit(c) for c in HEALTH_CLASSES]), F.col(HEALTH_TARGET)) - 1).cast("int")
    t = train.join(folds, "id").select("id", F.lit("oof").alias("split"), "fold", *HEALTH_NUMERIC, *HEALTH_CATEGORICAL, idx.alias("y"))
    u = test.select("id", F.lit("test").alias("split"), F.lit(-1).alias("fold"), *HEALTH_NUMERIC, *HEALTH_CATEGORICAL,
                    F.lit(None).cast("int").alias("y"))
    return _coded(t.unionByName(u))


def health_design(spark: SparkSession, root: str) -> DataFrame:
    """Health rows with one-vs-rest cross-fitted target means per class (per-fold arrays), written
    to the checkpoint folder."""
    rows = health_rows(spark, root).withColumn("_inner", F.pmod(F.col("id"), F.lit(5)).cast("int"))
    keys = [F.coalesce(F.col(c), F.lit("missing")).alias(f"{c}__key") for c in HEALTH_CATEGORICAL]
    rows = rows.select("*", *keys, *[(F.col("y") == j).cast("int").alias(f"_y{j}") for j in range(K)])
    checkpoint_root(spark)
    # Each pass reads its input three times (rows, fitting statistics, join back), so every
    # pass starts from a checkpoint instead of re-running the passes before it.
    rows = rows.checkpoint()
    rows = spread(rows, rows.count())
    for j in range(K):
        rows = fold_local_encodings(rows, [f"{c}__key" for c in HEALTH_CATEGORICAL], FOLDS, label=f"_y{j}", suffix=f"_c{j}").checkpoint()
    return rows


def _inputs(f: int) -> list[tuple[str, object]]:
    num = [(c, F.coalesce(F.col(c), F.lit(MISSING_FILL))) for c in HEALTH_NUMERIC]
    cat = [(f"{c}_code", F.col(f"{c}_code").cast("double")) for c in HEALTH_CATEGORICAL]
    te = [(f"{c}_te{j}", F.element_at(f"{c}__key_c{j}_te", f + 1)) for c in HEALTH_CATEGORICAL for j in range(K)]
    return num + cat + te


def _fit_forest(design: DataFrame, f: int, num_trees: int, max_depth: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    inputs = _inputs(f)
    frame = design.select("id", "split", "fold", F.col("y").cast("double").alias("label"), *[c.cast("double").alias(n) for n, c in inputs])
    train = frame.filter(F.col("fold").between(0, FOLDS - 1) & (F.col("fold") != f))
    # Balanced class weights n / (K * n_class) over this fold's training rows (K rows to broadcast).
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    n = train.agg(F.count(F.lit(1))).scalar()
    train = train.join(F.broadcast(counts), "label").withColumn("weight", n / (F.lit(float(K)) * F.col("_nc")))
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=num_trees,
                                    maxDepth=max_depth, seed=SEED + f)
    model = Pipeline(stages=[VectorAssembler(inputCols=[n_ for n_, _ in inputs], outputCol="features", handleInvalid="keep"),
                             forest]).fit(train)
    scored = model.transform(frame.filter((F.col("fold") == f) | (F.col("fold") < 0)))
    return scored.select("id", "split", "fold", "label", vector_to_array("probability").alias("proba"))


def multiclass_oof_training(spark: SparkSession, root: str, out_dir: str | None = None, model_name: str = "h_forest",
                            num_trees: int = 60, max_depth: int = 8) -> DataFrame:
    """Class-weighted forests per fold; archives out-of-fold and test probability vectors (test:
    mean of the fold models) and writes each fold's balanced accuracy."""
    out_dir = out_dir or run_folder(spark, "multiclass_oof")
    design = health_design(spark, root)
    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = list(pool.map(lambda f: _fit_forest(design, f, num_trees, max_depth), range(FOLDS)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    mean = scored.groupBy("id", "split", "fold").agg(
        F.array(*[F.avg(F.element_at("proba", j + 1)) for j in range(K)]).alias("proba"), F.first("label").alias("label"))
    archive_predictions(mean.select(F.lit(model_name).alias("model"), "split", "fold", "id", "proba", "label"), f"{out_dir}/scores")
    stored = spark.read.parquet(f"{out_dir}/scores").filter(F.col("model") == model_name)
    pred = F.array_position(F.col("proba"), F.array_max("proba")) - 1
    oof = stored.filter(F.col("split") == "oof").select("fold", F.col("label").cast("int").alias("y"), pred.cast("int").alias("p"))
    per_class = oof.groupBy("fold", "y").agg(F.avg((F.col("y") == F.col("p")).cast("double")).alias("recall"))
    per_class.groupBy("fold").agg(F.avg("recall").alias("balanced_accuracy")).coalesce(1).write.mode("errorifexists").json(f"{out_dir}/report")
    return stored.select("id", "split", F.col("fold").cast("int"), "proba")


def _adversarial(spark: SparkSession, root: str, num_trees: int = 50, max_depth: int = 6):
    """Out-of-fold test-membership probabilities of every row and per-fold importances."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    train = load(spark, root, "health_train", nan_as_null=True).select("id", *HEALTH_NUMERIC, *HEALTH_CATEGORICAL, F.lit(0.0).alias("label"))
    test = load(spark, root, "health_test", nan_as_null=True).select("id", *HEALTH_NUMERIC, *HEALTH_CATEGORICAL, F.lit(1.0).alias("label"))
    rows = _coded(train.unionByName(test))
    rows = rows.withColumn("_fold", F.floor(unit_hash(SEED, F.col("label"), F.col("id")) * ADV_FOLDS).cast("int"))
    names = HEALTH_NUMERIC + HEALTH_CATEGORICAL
    frame = rows.select("id", "label", "_fold", *[F.coalesce(F.col(c), F.lit(MISSING_FILL)).alias(c) for c in HEALTH_NUMERIC],
                        *[F.col(f"{c}_code").cast("double").alias(c) for c in HEALTH_CATEGORICAL])
    checkpoint_root(spark)
    frame = frame.checkpoint()
    frame = spread(frame, frame.count())

    def fit(f):
        forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=SEED + f)
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(frame.filter(F.col("_fold") != f))
        scored = model.transform(frame.filter(F.col("_fold") == f)).select("id", "label", vector_to_array("probability")[1].alias("p_test"))
        return scored, model.stages[-1].featureImportances.toArray().tolist()

    with ThreadPoolExecutor(max_workers=ADV_FOLDS) as pool:
        fitted = list(pool.map(fit, range(ADV_FOLDS)))
    scored = fitted[0][0]
    for s, _ in fitted[1:]:
        scored = scored.unionByName(s)
    importances = [(n, f, float(v)) for f, (_, imp) in enumerate(fitted) for n, v in zip(names, imp)]
    return scored, importances


def adversarial_validation(spark: SparkSession, root: str) -> DataFrame:
    """Mean fold importance and rank of every feature for telling test rows from training rows,
    plus a ``__auc__`` row holding the out-of-fold ROC AUC."""
    scored, importances = _adversarial(spark, root)
    per_fold = spark.createDataFrame(importances, "feature string, fold int, importance double")
    # One row per feature (a dozen): a single ordered window is fine.
    mean = per_fold.groupBy("feature").agg(F.avg("importance").alias("importance"))
    ranked = mean.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int"))
    auc = mx.roc_auc(scored, "label", "p_test").select(F.lit("__auc__").alias("feature"), F.col("auc").alias("importance"),
                                                         F.lit(0).alias("rank"))
    return ranked.unionByName(auc)


def density_ratios(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, float], float]:
    """``(id, p_test, weight)`` of every training row, the mean importance of each feature, and the ROC AUC.

    The weight is the clipped ratio of being a test row to being a training row, by a classifier that did
    not see the row, divided by its mean, so that weights average 1.
    """
    scored, importances = _adversarial(spark, root)
    scored = scored.checkpoint()
    ratio = F.least(F.greatest(F.try_divide(F.col("p_test"), 1 - F.col("p_test")), F.lit(WEIGHT_CLIP[0])), F.lit(WEIGHT_CLIP[1]))
    train = scored.filter(F.col("label") == 0).select("id", "p_test", F.coalesce(ratio, F.lit(WEIGHT_CLIP[1])).alias("ratio"))
    mean = train.agg(F.avg("ratio")).scalar()
    importance = {}
    for name, _, value in importances:
        importance[name] = importance.get(name, 0.0) + value / ADV_FOLDS
    auc = mx.roc_auc(scored, "label", "p_test").first()["auc"]
    return train.select("id", "p_test", (F.col("ratio") / mean).alias("weight")), importance, auc


def density_ratio_weights(spark: SparkSession, root: str) -> DataFrame:
    """Training rows weighted towards the test population."""
    return density_ratios(spark, root)[0]


def network_inputs(design: DataFrame, f: int) -> DataFrame:
    """Rows with ``inputs``, an array of all network inputs of outer fold ``f``: bounded, periodic and normalised
    numerics, one-vs-rest target means, and codes of values common to training and test rows.

    Scales, target means and codes come from the training rows of the other folds.
    """
    fit = design.filter(F.col("fold").between(0, FOLDS - 1) & (F.col("fold") != f))
    codes = enc.common_value_codes(fit, design.filter(F.col("split") == "test"), HEALTH_CATEGORICAL)
    rows = enc.apply_codes(design, codes, HEALTH_CATEGORICAL, suffix="_common")
    means = [F.element_at(f"{c}__key_c{j}_te", f + 1) for c in HEALTH_CATEGORICAL for j in range(K)]
    return neural_inputs(rows, fit).select(
        "id", "split", "fold", F.col("y").cast("double").alias("label"),
        F.concat("bounded", "periodic", "normalised", F.array(*means, *[F.col(f"{c}_common").cast("double") for c in HEALTH_CATEGORICAL])).alias("inputs"))


def _fit_network(design: DataFrame, f: int, hidden: int, max_iter: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    frame = network_inputs(design, f).withColumn("_raw", array_to_vector("inputs"))
    frame = spread(frame, design.count())
    width = frame.select(F.size("inputs")).first()[0]
    net = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=[width, hidden, K], maxIter=max_iter, seed=SEED + f)
    model = Pipeline(stages=[StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True), net]).fit(
        frame.filter(F.col("fold").between(0, FOLDS - 1) & (F.col("fold") != f)))
    scored = model.transform(frame.filter((F.col("fold") == f) | (F.col("fold") < 0)))
    return scored.select("id", "split", "fold", "label", vector_to_array("probability").alias("proba"))


def neural_oof_training(spark: SparkSession, root: str, out_dir: str | None = None, model_name: str = "h_mlp_spark",
                        hidden: int = 16, max_iter: int = 200) -> DataFrame:
    """A multilayer perceptron per fold on inputs fitted on its training folds; archives out-of-fold
    and test (mean of the fold models) probability vectors."""
    out_dir = out_dir or run_folder(spark, "neural_oof")
    design = health_design(spark, root)
    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = list(pool.map(lambda f: _fit_network(design, f, hidden, max_iter), range(FOLDS)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    mean = scored.groupBy("id", "split", "fold").agg(
        F.array(*[F.avg(F.element_at("proba", j + 1)) for j in range(K)]).alias("proba"))
    archive_predictions(mean.select(F.lit(model_name).alias("model"), "split", "fold", "id", "proba"), f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores").filter(F.col("model") == model_name).select(
        "id", "split", F.col("fold").cast("int"), "proba")
