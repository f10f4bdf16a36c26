"""Random screen and promotion of boosted-regressor settings on the regression task.

A seeded list of bounded settings is scored by RMSE on fold 0; the three best are rerun on every
fold; the lowest mean RMSE wins and is refitted on all rows with the median early-stopped tree
count of its fold models, and the refitted model is saved in the run folder. Each fit is a
distributed MLlib job; independent fits are submitted concurrently.
"""

from __future__ import annotations

import random
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators import encoders as enc
from ..session import checkpoint_root, run_folder
from ..sources.tables import EXAM_CATEGORICAL, EXAM_NUMERIC, EXAM_TARGET, load
from .exam import kfold_assign

SEED, FOLDS, N_TRIALS, PROMOTE = 42, 3, 6, 3
EARLY_STOP_SHARE = 0.1


def trial_settings(n: int = N_TRIALS, seed: int = SEED) -> list[dict]:
    """Seeded settings within fixed bounds: depth 3-6, step 0.05-0.3, up to 40-80 trees, row share 0.6-1."""
    rng = random.Random(seed)
    return [{"trial": t, "maxDepth": rng.randint(3, 6), "stepSize": round(rng.uniform(0.05, 0.3), 3),
             "maxIter": rng.randint(40, 80), "subsamplingRate": round(rng.uniform(0.6, 1.0), 2)} for t in range(n)]


def _frame(spark: SparkSession, root: str) -> DataFrame:
    rows = load(spark, root, "exam_train")
    coded = enc.apply_codes(rows, enc.shared_vocabulary([rows], EXAM_CATEGORICAL), EXAM_CATEGORICAL)
    frame = coded.join(kfold_assign(spark, root, FOLDS), "id").select(
        "id", "fold", F.col(EXAM_TARGET).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in EXAM_NUMERIC + EXAM_CATEGORICAL],
        (unit_hash(SEED + 7, F.col("id")) < EARLY_STOP_SHARE).alias("_early_stop"))
    checkpoint_root(spark)
    return frame.checkpoint()


def _pipeline(setting: dict, early_stop: bool, max_iter: int | None = None):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    params = dict(maxDepth=setting["maxDepth"], stepSize=setting["stepSize"], maxIter=max_iter or setting["maxIter"],
                  subsamplingRate=setting["subsamplingRate"], seed=SEED, labelCol="label", featuresCol="features")
    if early_stop:
        params.update(validationIndicatorCol="_early_stop", validationTol=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=EXAM_NUMERIC + EXAM_CATEGORICAL, outputCol="features"), GBTRegressor(**params)])


def _fold_rmse(frame: DataFrame, setting: dict, f: int) -> tuple[float, int]:
    model = _pipeline(setting, early_stop=True).fit(frame.filter(F.col("fold") != f))
    pred = model.transform(frame.filter(F.col("fold") == f))
    rmse = pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]
    return float(rmse), int(model.stages[-1].getNumTrees)


def regression_screen_and_promote(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Promoted trials with their fold-0 and mean RMSE; the winner is refitted on all rows and saved."""
    out_dir = out_dir or run_folder(spark, "regression_screen")
    frame = _frame(spark, root)
    settings = {s["trial"]: s for s in trial_settings()}
    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        screen = dict(zip(settings, pool.map(lambda t: _fold_rmse(frame, settings[t], 0), settings)))
    promoted = sorted(settings, key=lambda t: (screen[t][0], t))[:PROMOTE]
    jobs = [(t, f) for t in promoted for f in range(1, FOLDS)]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        rest = dict(zip(jobs, pool.map(lambda tf: _fold_rmse(frame, settings[tf[0]], tf[1]), jobs)))
    results = []
    for t in promoted:
        per_fold = [screen[t]] + [rest[(t, f)] for f in range(1, FOLDS)]
        results.append((t, screen[t][0], sum(r for r, _ in per_fold) / FOLDS, [n for _, n in per_fold]))
    winner = min(results, key=lambda r: (r[2], r[0]))
    trees = int(statistics.median(winner[3]))
    _pipeline(settings[winner[0]], early_stop=False, max_iter=trees).fit(frame).write().save(f"{out_dir}/winner_model")
    return spark.createDataFrame([(t, r0, m, t == winner[0]) for t, r0, m, _ in results],
                                 "trial int, fold0_rmse double, mean_rmse double, winner boolean")
