"""Build the final rank blend model by model: each newcomer joins, replaces a member or is refused.

All blends that a newcomer could lead to are scored in one job: a blend is a list of weights over the ranks
of all models.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blend_auc import blend_pairs
from ..operators.ordering import rank_normalize
from ..session import checkpoint_root, run_folder
from ..sources.tables import USAGE_TARGET, load
from .scores import assemble_meta_features

FIRST = "gbdt_te"
NEWCOMERS = ["mlp_real", "tabm", "catb_11f", "gbdt_raw", "gbdt_freq", "lgbm_fast", "logreg_stack"]
NEWCOMER_WEIGHTS = [round(0.025 * i, 3) for i in range(1, 21)]
FOLDS = range(5)
LEAST_GAIN = 0.00015
SCORE_DIGITS = 12


def ranked_rows(spark: SparkSession, root: str, models: list[str]) -> DataFrame:
    """``y``, ``fold`` and ``ranks`` (one per model) of the labelled out-of-fold rows that every model scored."""
    meta = assemble_meta_features(spark, root, models).filter(F.col("split") == "oof")
    complete = meta.dropna(subset=[f"pred_{m}" for m in models])  # drops NaN as well
    labels = load(spark, root, "usage_train").select("id", F.col(USAGE_TARGET).alias("y")).dropna()
    rows = complete.join(labels, "id")
    scores = F.posexplode(F.array(*[f"pred_{m}" for m in models])).alias("model", "score")
    checkpoint_root(spark)
    ranks = rank_normalize(rows.select("id", "fold", "y", scores).checkpoint(), "score", ["model"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("model", "rank"))), lambda x: x["rank"])
    return ranks.groupBy("id").agg(F.first("fold").alias("fold"), F.first("y").alias("y"), in_order.alias("ranks")).drop("id").checkpoint()


def blend_aucs(rows: DataFrame, blends: list[list[float]]) -> list[dict]:
    """ROC AUC of each blend: over all rows (``all``), in each fold (``in``) and over all rows but each fold's (``out``)."""
    scores = [F.element_at("ranks", i + 1) for i in range(len(blends[0]))]
    place = F.when(F.col("fold").isin(list(FOLDS)), F.col("fold")).otherwise(len(FOLDS))
    counted = blend_pairs(rows, scores, F.col("y") == 1, blends, place, len(FOLDS) + 1, SCORE_DIGITS)
    everywhere = [*FOLDS, len(FOLDS)]
    parts = {("all", None): everywhere} | {("in", f): [f] for f in FOLDS} | {("out", f): [p for p in everywhere if p != f] for f in FOLDS}

    def auc(pairs, positives, negatives, among):
        possible = positives[among].sum() * negatives[among].sum()
        return float(pairs[np.ix_(among, among)].sum() / possible) if possible else None

    return [{key: auc(*blend, among) for key, among in parts.items()} for blend in zip(*counted)]


def _better(auc: dict, than: dict, folds=FOLDS) -> bool:
    return all(auc["in", f] is not None and auc["in", f] > than["in", f] for f in folds)


def _best(aucs: list[dict], key: tuple) -> int:
    """The first of the highest values; a value that is undefined is the lowest."""
    return max(range(len(aucs)), key=lambda i: (-1.0 if aucs[i][key] is None else aucs[i][key], -i))


def grow_rank_blend(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Offer each newcomer to the blend in turn; one row per newcomer says what became of it.

    A newcomer joins with the weight of the highest ROC AUC if that gains enough and every fold gains, also at the
    weight that the other folds choose. Failing that, it takes the place of the member whose loss costs least, under
    the same gates. The final members and weights are written as a frozen spec.
    """
    out_dir = out_dir or run_folder(spark, "blend_growth")
    models = [FIRST, *NEWCOMERS]
    rows = ranked_rows(spark, root, models)
    members, steps = {FIRST: 1.0}, []
    for step, model in enumerate(NEWCOMERS, 1):
        joined = [{m: (1 - w) * weight for m, weight in members.items()} | {model: w} for w in NEWCOMER_WEIGHTS]
        swapped = [{model if m == old else m: weight for m, weight in members.items()} for old in members]
        now, *aucs = blend_aucs(rows, [[blend.get(m, 0.0) for m in models] for blend in (members, *joined, *swapped)])
        add, swap = aucs[:len(joined)], aucs[len(joined):]
        gain = lambda auc: None if auc["all", None] is None else auc["all", None] - now["all", None]
        enough = lambda auc: gain(auc) is not None and gain(auc) >= LEAST_GAIN and _better(auc, now)
        best, best_swap = _best(add, ("all", None)), _best(swap, ("all", None))
        action, replaced, weight, gained, after = "refuse", None, NEWCOMER_WEIGHTS[best], gain(add[best]), now
        if enough(add[best]) and all(_better(add[_best(add, ("out", f))], now, [f]) for f in FOLDS):
            action, after, members = "add", add[best], joined[best]
        elif enough(swap[best_swap]):
            replaced = list(members)[best_swap]
            action, weight, gained, after, members = "replace", members[replaced], gain(swap[best_swap]), swap[best_swap], swapped[best_swap]
        steps.append((step, model, action, replaced, weight, gained, after["all", None]))
    spec = json.dumps({"models": list(members), "weights": list(members.values()), "auc": steps[-1][-1]})
    spark.createDataFrame([(spec,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{out_dir}/spec")
    return spark.createDataFrame(steps, "step int, model string, action string, replaced string, weight double, gain double, blend_auc double")
