"""Joins that keep NULL keys matchable and fail loudly on broken one-to-one assumptions.

Category values may be NULL, and NULL is a value of its own in every encoder, so lookups join with
null-safe equality. The planner is left to choose broadcast or sort-merge (AQE converts to a
broadcast at run time when the fitted side turns out small), so nothing here forces a broadcast of
a table whose size grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (an aggregate) to every row of ``df``.

    The row is a scalar subquery: Spark computes it once and uses it as a constant, so there is
    no join and nothing is paired.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_const")).scalar()
    return df.withColumn("_const", packed).select(*df.columns, *[F.col("_const")[c].alias(c) for c in one_row.columns])


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys with NULL = NULL; the result keeps the left key columns."""
    keys = list(keys)
    if not keys:
        return with_constants(left, right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join each dimension on its keys; unmatched rows keep NULL attributes."""
    out = fact
    for dim, keys in dims:
        out = join_on(out, dim, keys, how="left")
    return out


def key_problems(left: DataFrame, right: DataFrame, key: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Offending keys: duplicated on either side or present on both, one row per problem."""
    names = dict(names or {"left_dup": "duplicate_in_left", "right_dup": "duplicate_in_right", "both": "in_both"})
    ld = left.groupBy(key).count().filter("count > 1").select(F.lit(names["left_dup"]).alias("problem"), key)
    rd = right.groupBy(key).count().filter("count > 1").select(F.lit(names["right_dup"]).alias("problem"), key)
    both = left.select(key).distinct().join(right.select(key).distinct(), key, "inner").select(
        F.lit(names["both"]).alias("problem"), key
    )
    return ld.unionByName(rd).unionByName(both)


def join_one_to_one(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join that fails when either side repeats a key (or, for inner joins, when keys are missing)."""
    for name, df in (("left", left), ("right", right)):
        if df.groupBy(key).count().filter("count > 1").limit(1).count():
            raise ValueError(f"{name} side repeats {key}")
    out = left.join(right, key, how)
    if how == "inner":
        missing = left.join(right, key, "left_anti").limit(1).count() + right.join(left, key, "left_anti").limit(1).count()
        if missing:
            raise ValueError(f"{key} values missing on one side")
    return out
