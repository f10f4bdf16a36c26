"""Unusual survey respondents, and a trial of new feature blocks against the same blocks with shuffled rows.

A new block of columns can raise a score merely because trees get more columns to split on. The trial
therefore fits every fold three times: without the block, with it, and with a placebo that holds the block's
own values dealt to other rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import stable_hash, unit_hash
from ..operators import encoders as enc
from ..operators import metrics as mx
from ..operators.isolation import anomaly_score, grow_forest
from ..operators.ordering import hash_bucket, positions
from ..session import checkpoint_root, run_folder, spread
from ..sources.reports import write_report
from ..sources.tables import USAGE_CATEGORICAL, USAGE_NUMERIC, load
from .stacking import fit_clusters, nearest_cluster
from .training import EARLY_STOP_SHARE, FOLDS, MISSING_FILL, SEED, binary_rows, fit_folds, variant_inputs

SCREEN_TIME = ["daily_screen_time_hours", "social_media_hours", "gaming_hours", "work_study_hours", "weekend_screen_time"]
ACTIVITY = ["notifications_per_day", "app_opens_per_day"]
TREES = 40
LEAST_GAIN, LEAST_PLACEBO_GAIN = 0.00015, 0.0001


def anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual the numeric answers of every labelled and unlabelled respondent are, from 0 to 1.

    The forest is grown on labelled rows without id and label.
    """
    train, test = (load(spark, root, name, nan_as_null=True).select("id", *USAGE_NUMERIC) for name in ("usage_train", "usage_test"))
    score = anomaly_score(grow_forest(train, USAGE_NUMERIC)).alias("anomaly_score")
    return train.select(F.lit("train").alias("split"), "id", score).unionAll(test.select(F.lit("test"), "id", score))


def interactions() -> Column:
    """Products and ratios of hours on screen with daily notifications and app openings; missing ones are -1."""
    pairs = [(hours, count) for hours in SCREEN_TIME for count in ACTIVITY]
    known = lambda value: F.coalesce(value, F.lit(MISSING_FILL))
    return F.struct(*[known(F.col(a) * F.col(b)).alias(f"{a}_times_{b}") for a, b in pairs],
                    *[known(F.try_divide(F.col(a), F.col(b))).alias(f"{a}_per_{b}") for a, b in pairs])


def with_unsupervised(rows: DataFrame) -> DataFrame:
    """Rows with ``unsupervised``: for each fold the cluster, the distance to its centre and an anomaly score, all
    learned without labels on the other folds."""
    def learn(fold: int):
        others = rows.filter(F.col("fold") != fold)
        return fit_clusters(others, SEED + fold), grow_forest(others, USAGE_NUMERIC, seed=SEED + fold)

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        learned = list(pool.map(learn, range(FOLDS)))
    out, names = rows, []
    for fold, (clusters, forest) in enumerate(learned):
        added = [f"cluster_{fold}", f"distance_{fold}", f"anomaly_{fold}"]
        cluster, distance = nearest_cluster(clusters)
        scored = clusters.transform(out)
        out = scored.select(*out.columns, cluster.cast("double").alias(added[0]), distance.alias(added[1]), anomaly_score(forest).alias(added[2]))
        names += added
    return out.select(*rows.columns, F.struct(*names).alias("unsupervised"))


def shuffled_within(rows: DataFrame, group: str, key: str, column: str, out: str, seed: int = SEED) -> DataFrame:
    """Rows with ``out``: the values of ``column`` dealt anew among the rows of each group, each used once.

    Rows are numbered in the order of two unrelated hashes of ``key``, and the value at a place in the one order
    goes to the row at that place in the other.
    """
    def numbered(frame: DataFrame, salt: str) -> DataFrame:
        hashed = frame.withColumn("_hash", stable_hash(f"{seed}-{salt}", key))
        return positions(hashed, [group], ["_hash", key], out="_place", bucket=hash_bucket("_hash")).drop("_hash")

    values = numbered(rows.select(group, key, F.col(column).alias(out)), "from").drop(key)
    return numbered(rows, "to").join(values, [group, "_place"]).drop("_place")


def trial_rows(spark: SparkSession, root: str) -> DataFrame:
    """Development rows with their twelve raw features, both blocks, and each block's placebo."""
    rows = binary_rows(spark, root).filter(F.col("split") == "oof")
    rows = enc.apply_codes(rows, enc.shared_vocabulary([rows], USAGE_CATEGORICAL), USAGE_CATEGORICAL, suffix="_code")
    rows = rows.withColumn("_early_stop", unit_hash(SEED + 1, F.col("id")) < EARLY_STOP_SHARE)
    checkpoint_root(spark)
    coded = rows.checkpoint()
    count = coded.count()
    rows = with_unsupervised(spread(coded, count)).withColumn("interactions", interactions()).checkpoint()
    for block in ("interactions", "unsupervised"):
        rows = shuffled_within(rows, "fold", "id", block, f"{block}_placebo")
    return spread(rows, count)


def block_inputs(rows: DataFrame, column: str, fold: int) -> list[tuple[str, Column]]:
    """Model inputs of a block for one fold: its own columns, or those learned without that fold."""
    names = rows.schema[column].dataType.names
    if column.startswith("unsupervised"):
        names = [name for name in names if name.endswith(f"_{fold}")]
    return [(f"block_{name}", F.col(column)[name]) for name in names]


def placebo_feature_trial(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold ROC AUC without each block, with it and with its placebo, and whether the block is worth keeping.

    A block is promoted if it beats both by a margin and helps in every fold. The AUC of each fold is written as a report.
    """
    out_dir = out_dir or run_folder(spark, "feature_trial")
    rows = trial_rows(spark, root)
    versions = {"base": None} | {name: name for block in ("interactions", "unsupervised") for name in (block, f"{block}_placebo")}

    jobs = [(v, f) for v in versions for f in range(FOLDS)]
    fitted = fit_folds(rows, [(f, variant_inputs("raw", f) + (block_inputs(rows, versions[v], f) if versions[v] else [])) for v, f in jobs], max_iter=TREES)
    scores = reduce(DataFrame.unionAll, [scored.select(F.lit(v).alias("version"), "fold", "label", "score")
                                         for (v, _), (_, scored) in zip(jobs, fitted)]).checkpoint()
    pooled = {row.version: row.auc for row in mx.roc_auc(scores, "label", "score", ["version"]).collect()}  # five rows
    by_fold = mx.roc_auc(scores, "label", "score", ["version", "fold"]).select("version", "fold", "auc")
    write_report(by_fold, f"{out_dir}/fold_auc")
    folds = {(row.version, row.fold): row.auc for row in spark.read.json(f"{out_dir}/fold_auc").collect() if "auc" in row and row.auc is not None}

    def verdict(block: str) -> tuple:
        base, candidate, placebo = pooled["base"], pooled[block], pooled[f"{block}_placebo"]
        up = sum((block, f) in folds and folds[block, f] > folds["base", f] for f in range(FOLDS))
        gain, placebo_gain = candidate - base, candidate - placebo
        return block, base, candidate, placebo, gain, placebo_gain, up, gain >= LEAST_GAIN and placebo_gain >= LEAST_PLACEBO_GAIN and up == FOLDS

    return spark.createDataFrame([verdict(block) for block in ("interactions", "unsupervised")], (
        "block string, base_auc double, candidate_auc double, placebo_auc double, gain double, placebo_gain double, folds_up int, promoted boolean"))
