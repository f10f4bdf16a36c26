"""The prediction archive: one row per archived score of a model run.

Restarted runs re-archive rows, so readers pick the *current* row of each key: the one with the
latest ``archived_at`` (ties: larger ``score_id``). Both are packed into one number, so that the choice
is a hash aggregate over plain columns: it combines map-side and needs no sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_KEY = ("task", "model", "seed", "split", "id")


def recency() -> Column:
    """One number that orders rows by ``archived_at``, then ``score_id``: microseconds times more than the range of an id, plus the id."""
    at = F.col("archived_at")
    minutes = F.unix_date(F.to_date(at)).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    micros = minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")
    return (micros.cast("decimal(18,0)") * F.lit(Decimal(2 * 10**19))).cast("decimal(38,0)") + F.col("score_id")


def current_rows(scores: DataFrame, key: Sequence[str] = SCORE_KEY, with_versions: bool = False) -> DataFrame:
    """Latest row per key (``archived_at``, then ``score_id``); optional count of versions.

    Leave out array columns that are not needed: with one of them Spark sorts instead of hashing.
    """
    rest = [c for c in scores.columns if c not in key]
    aggs = [F.max_by(c, "_recency").alias(c) for c in rest]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    return scores.withColumn("_recency", recency()).groupBy(*key).agg(*aggs)


def current_scores(
    scores: DataFrame,
    task: str,
    models: Sequence[str] | None = None,
    splits: Sequence[str] | None = None,
    seeds: Sequence[int] | None = None,
    model_like: str | None = None,
    drop_nan: bool = False,
) -> DataFrame:
    """Current rows of one task, filtered before the aggregate so the scan prunes them."""
    df = scores.filter(F.col("task") == task)
    if models is not None:
        df = df.filter(F.col("model").isin(list(models)))
    if model_like is not None:
        df = df.filter(F.col("model").like(model_like))
    if splits is not None:
        df = df.filter(F.col("split").isin(list(splits)))
    if seeds is not None:
        df = df.filter(F.col("seed").isin(list(seeds)))
    vectors = ["proba"] if task == "health" else []
    cur = current_rows(df.select("score_id", *SCORE_KEY, "fold", "score", *vectors, "archived_at"))
    if drop_nan:
        cur = cur.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return cur


def archive_predictions(df: DataFrame, path: str, partition_cols: Sequence[str] = ("model", "split")) -> None:
    """Append-safe archive write: replaces only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
