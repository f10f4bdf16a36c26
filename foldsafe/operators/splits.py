"""Reproducible splits: stratified and plain k-fold, exact-size stratified splits, sealed holdouts,
group folds, period splits and walk-forward windows.

Membership is decided by the stable hash of the seed and the row id, never by ``rand()`` or file
order, so the same inputs give the same folds on any partitioning. Exact balance comes from each
row's position within its class in hash order, computed by the bucketed running count of
``ordering.positions`` (the hash is uniform, so its top bits make even buckets). Tables with one row per class are broadcast,
so rows never move by their label.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import stable_hash
from .joins import join_on
from .ordering import hash_bucket, positions


def _fraction(x: float) -> Fraction:
    return Fraction(x).limit_denominator(10**6)


def class_positions(df: DataFrame, id_col: str, label: str | None, seed: int, bucket_bits: int = 10) -> DataFrame:
    """Add ``_pos``: position within the label's class in (hash(seed, id), id) order."""
    by = [label] if label else []
    h = df.withColumn("_h", stable_hash(seed, id_col))
    return positions(h, by, ["_h", id_col], out="_pos", bucket=hash_bucket("_h", bucket_bits)).drop("_h")


def class_quotas(df: DataFrame, label: str | None, fraction: float, total_rule: str = "ceil") -> DataFrame:
    """Per class: size ``_n`` and an exact quota ``_q`` by largest remainders.

    Each quota is floor or ceil of ``fraction * n_c``; together they sum to ``ceil(fraction * n)``
    (``total_rule='ceil'``) or round-half-up of it (``'half_up'``). Remainder ties go to the smaller
    class value. The table has one row per class, so its window runs on a handful of rows.
    """
    fr = _fraction(fraction)
    num, den = fr.numerator, fr.denominator
    by = [label] if label else []
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_fl", F.floor(F.col("_n") * num / den).cast("long")).withColumn(
        "_rem", (F.col("_n") * num) % den
    )
    all_rows = Window.partitionBy()
    n_total = F.sum("_n").over(all_rows)
    if total_rule == "ceil":
        target = -F.floor(-n_total * num / den)
    elif total_rule == "half_up":
        target = F.floor((n_total * 2 * num + den) / (2 * den))
    else:
        raise ValueError(total_rule)
    extra = target - F.sum("_fl").over(all_rows)
    order = [F.col("_rem").desc()] + ([F.col(label).asc_nulls_first()] if label else [])
    ranked = counts.withColumn("_extra", extra).withColumn("_rr", F.row_number().over(Window.orderBy(*order)))
    q = F.col("_fl") + F.when((F.col("_rem") > 0) & (F.col("_rr") <= F.col("_extra")), 1).otherwise(0)
    return ranked.select(*by, "_n", q.cast("long").alias("_q"))


def stratified_kfold(df: DataFrame, id_col: str, label: str | None, k: int = 5, seed: int = 42) -> DataFrame:
    """``(id, fold)``: within each class fold sizes differ by at most 1, and so do the totals."""
    pos = class_positions(df.select(id_col, *([label] if label else [])), id_col, label, seed)
    return _assign_folds(pos, id_col, label, k).select(id_col, "fold")


def _assign_folds(pos: DataFrame, id_col: str, label: str | None, k: int, start: str | None = None) -> DataFrame:
    by = [label] if label else []
    rel = F.col("_pos") - (F.col(start) if start else F.lit(0))
    pos = pos.withColumn("_rel", rel)
    sizes = pos.groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    if by:
        w = Window.orderBy(F.col(label).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.withColumn("_before", F.coalesce(F.sum("_m").over(w), F.lit(0)))
        pos = join_on(pos, F.broadcast(sizes.select(*by, "_before")), by)
    else:
        pos = pos.withColumn("_before", F.lit(0))
    return pos.withColumn("fold", F.pmod(F.col("_before") + F.col("_rel"), F.lit(k)).cast("int")).drop("_rel", "_before")


def kfold(df: DataFrame, id_col: str, k: int = 3, seed: int = 42, shuffle: bool = True) -> DataFrame:
    """Unstratified folds of near-equal size; unshuffled, the fold is the id-order position mod k."""
    base = df.select(id_col)
    if shuffle:
        return stratified_kfold(base, id_col, None, k, seed)
    pos = positions(base, [], [id_col], out="_pos")
    return pos.select(id_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias("fold"))


def stratified_split(df: DataFrame, id_col: str, label: str, fraction: float = 0.5, seed: int = 42,
                     names: tuple[str, str] = ("calibration", "decision"), part_col: str = "part") -> DataFrame:
    """Exact-size stratified two-way split: per class floor/ceil of the fraction, total round-half-up."""
    base = df.select(id_col, label)
    pos = class_positions(base, id_col, label, seed)
    quotas = class_quotas(base, label, fraction, "half_up")
    joined = join_on(pos, F.broadcast(quotas), [label])
    return joined.select(
        id_col, F.when(F.col("_pos") < F.col("_q"), F.lit(names[0])).otherwise(F.lit(names[1])).alias(part_col)
    )


def freeze_folds(df: DataFrame, id_col: str, label: str, holdout: float = 0.2, k: int = 5, seed: int = 42) -> DataFrame:
    """Sealed holdout (``fold = -2``) of exactly ceil(holdout * n) rows, stratified, then k folds.

    The first quota rows of each class in hash order are the holdout; the rest are numbered on from
    there into folds 0..k-1, rotated across classes so that fold totals stay within one another.
    """
    base = df.select(id_col, label)
    pos = class_positions(base, id_col, label, seed)
    quotas = class_quotas(base, label, holdout, "ceil")
    joined = join_on(pos, F.broadcast(quotas), [label])
    hold = joined.filter(F.col("_pos") < F.col("_q")).select(
        id_col, F.lit("holdout").alias("split"), F.lit(-2).alias("fold")
    )
    dev = _assign_folds(joined.filter(F.col("_pos") >= F.col("_q")), id_col, label, k, start="_q").select(
        id_col, F.lit("development").alias("split"), "fold"
    )
    return hold.unionByName(dev)


def fold_report(folds: DataFrame, labelled: DataFrame, id_col: str, label: str) -> DataFrame:
    """Rows and label rate per split, and rows per fold (``rollup(split, fold)``)."""
    j = folds.join(labelled.select(id_col, label), id_col)
    return (
        j.rollup("split", "fold")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("label_rate"))
        .filter(F.col("split").isNotNull())
    )


def group_kfold(group: str, k: int = 5, seed: int = 42) -> F.Column:
    """Fold of a row's group: ``pmod(hash(seed, group), k)``, so no group spans two folds."""
    return F.pmod(stable_hash(seed, group), F.lit(k)).cast("int")


def period_splits(df: DataFrame, period: str, valid_periods: Sequence[int], key: str) -> DataFrame:
    """For each validation period Y: rows with ``period < Y`` are train, ``= Y`` valid; later absent."""
    years = df.sparkSession.createDataFrame([(int(y),) for y in valid_periods], "valid_year int")
    return (
        df.select(key, period)
        .join(F.broadcast(years), F.col(period) <= F.col("valid_year"))
        .select(
            "valid_year",
            key,
            F.when(F.col(period) < F.col("valid_year"), F.lit("train")).otherwise(F.lit("valid")).alias("role"),
        )
    )


def walk_forward_windows(df: DataFrame, date: str, n_windows: int = 3, horizon: int = 16, min_train: int = 0) -> DataFrame:
    """Windows ending ``(b-1)*horizon`` days before the last date, each ``horizon`` days long.

    Counts training rows (dated before the window) and validation rows per window; windows whose
    training part has no more than ``min_train`` rows are dropped. The per-date counts are a small
    table (one row per date), so the windows are joined to it rather than to the rows.
    """
    spark = df.sparkSession
    per_date = df.groupBy(date).agg(F.count(F.lit(1)).alias("_n"))
    last = per_date.agg(F.max(date).alias("_last"))
    wins = last.select(F.explode(F.sequence(F.lit(1), F.lit(n_windows))).alias("window"), "_last")
    wins = wins.select(
        "window",
        F.date_sub(F.col("_last"), (F.col("window") - 1) * horizon).alias("valid_end"),
    ).withColumn("valid_start", F.date_sub(F.col("valid_end"), horizon - 1))
    counted = F.broadcast(wins).join(per_date, F.col(date) <= F.col("valid_end")).groupBy(
        "window", "valid_start", "valid_end"
    ).agg(
        F.sum(F.when(F.col(date) < F.col("valid_start"), F.col("_n")).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col(date) >= F.col("valid_start"), F.col("_n")).otherwise(0)).cast("long").alias("valid_rows"),
    )
    return counted.filter(F.col("train_rows") > min_train).select("window", "valid_start", "valid_end", "train_rows", "valid_rows")
