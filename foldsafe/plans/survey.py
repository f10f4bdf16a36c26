"""Jobs of the binary survey task (usage_train / usage_test): loading, audits, folds and
fold-local features. Each job takes a Spark session and the folder holding the tables.

Module constants ending in ``_SQL`` state what a job returns as DuckDB SQL over the same tables
(registered as views under their names); the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import scalar as fx
from ..functions.hashing import hash_sql
from ..operators import encoders as enc
from ..operators import splits
from ..operators.joins import key_problems
from ..operators.quantiles import exact_quantiles, long_values
from ..session import exists, run_folder
from ..sources import reports
from ..sources.tables import (SCHEMAS, USAGE_CATEGORICAL, USAGE_FEATURES, USAGE_NUMERIC, USAGE_TARGET, load,
                              load_bundle, table_path)

SEED = 42
FOLDS = 5
HOLDOUT = 0.2


def _nan_free(cols):
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in USAGE_NUMERIC else c for c in cols)


# ------------------------------------------------------------------------------ loading
def read_survey_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and unlabelled survey rows in one typed table tagged ``train`` / ``test``."""
    return load_bundle(
        spark, table_path(root, "usage_train"), table_path(root, "usage_test"), USAGE_FEATURES, USAGE_TARGET,
        SCHEMAS["usage_train"],
    )


READ_SURVEY_BUNDLE_SQL = f"""
SELECT 'train' AS split, id, {_nan_free(USAGE_FEATURES)}, addicted_label FROM usage_train
UNION ALL
SELECT 'test' AS split, id, {_nan_free(USAGE_FEATURES)}, CAST(NULL AS INTEGER) AS addicted_label FROM usage_test
"""


# ------------------------------------------------------------------------------ folds
def sealed_folds(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The sealed-holdout fold table of the binary task, computed (not written)."""
    train = load(spark, root, "usage_train")
    return splits.freeze_folds(train, "id", USAGE_TARGET, HOLDOUT, FOLDS, seed)


def freeze_sealed_folds(spark: SparkSession, root: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Freeze the stratified sealed holdout and five development folds.

    Writes, once, into a new run folder: the fold table, a report of rows and label rate per split
    and rows per fold, and the input's row count and order-free content hash. Returns the fold table
    as read back from storage, so later jobs never recompute it.
    """
    out_dir = out_dir or run_folder(spark, "folds")
    if exists(spark, f"{out_dir}/folds"):
        raise RuntimeError(f"fold table already frozen at {out_dir}")
    train = load(spark, root, "usage_train")
    folds = splits.freeze_folds(train, "id", USAGE_TARGET, HOLDOUT, FOLDS, seed)
    folds.write.mode("errorifexists").parquet(f"{out_dir}/folds")
    frozen = spark.read.parquet(f"{out_dir}/folds")
    report = splits.fold_report(frozen, train, "id", USAGE_TARGET)
    fp = reports.fingerprint(train)
    meta = report.select(F.to_json(F.struct("*")).alias("value")).unionByName(
        fp.select(F.to_json(F.struct("*")).alias("value"))
    )
    meta.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/report")
    return frozen.select("id", "split", "fold")


def _sealed_folds_sql(seed: int = SEED) -> str:
    h = hash_sql(seed, "id")
    return f"""
WITH base AS (SELECT id, addicted_label AS y, {h} AS h FROM usage_train),
p AS (SELECT id, y, row_number() OVER (PARTITION BY y ORDER BY h, id) - 1 AS pos FROM base),
c AS (SELECT y, count(*) AS n, (count(*) * 1) // 5 AS fl, (count(*) * 1) % 5 AS rem FROM base GROUP BY y),
t AS (SELECT (sum(n) * 1 + 4) // 5 - sum(fl) AS extra FROM c),
q AS (SELECT c.y, c.n, c.fl + CASE WHEN c.rem > 0 AND row_number() OVER (ORDER BY c.rem DESC, c.y) <= t.extra THEN 1 ELSE 0 END AS q
      FROM c, t),
d AS (SELECT y, n - q AS m, q FROM q),
b AS (SELECT y, q, COALESCE(sum(m) OVER (ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM d)
SELECT p.id,
       CASE WHEN p.pos < b.q THEN 'holdout' ELSE 'development' END AS split,
       CAST(CASE WHEN p.pos < b.q THEN -2 ELSE (b.before + p.pos - b.q) % 5 END AS INTEGER) AS fold
FROM p JOIN b ON p.y = b.y
"""


FREEZE_SEALED_FOLDS_SQL = _sealed_folds_sql()


def _stratified_folds_sql(table: str, label: str, k: int, seed: int = SEED) -> str:
    h = hash_sql(seed, "id")
    return f"""
WITH base AS (SELECT id, {label} AS y, {h} AS h FROM {table}),
p AS (SELECT id, y, row_number() OVER (PARTITION BY y ORDER BY h, id) - 1 AS pos FROM base),
s AS (SELECT y, count(*) AS m FROM base GROUP BY y),
b AS (SELECT y, COALESCE(sum(m) OVER (ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM s)
SELECT p.id, CAST((b.before + p.pos) % {k} AS INTEGER) AS fold FROM p JOIN b ON p.y = b.y
"""


# ------------------------------------------------------------------------------ audits
def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per column of usage_train: rows, nulls (NaN counts as NULL), exact distinct values, typed
    extremes as text, and for numeric columns mean, sample std and interpolated quartiles."""
    df = fx.nan_to_null(load(spark, root, "usage_train"))
    numeric = fx.numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count(c).alias(f"nn_{c}"), F.count_distinct(c).alias(f"d_{c}"), F.min(c).cast("string").alias(f"mn_{c}"),
                 F.max(c).cast("string").alias(f"mx_{c}")]
        if c in numeric:
            aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}")]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        (F.col("_rows") - F.col(f"nn_{c}")).alias("nulls"),
                        F.col(f"d_{c}").alias("distinct"),
                        F.col(f"mn_{c}").alias("min"),
                        F.col(f"mx_{c}").alias("max"),
                        (F.col(f"mean_{c}") if c in numeric else F.lit(None).cast("double")).alias("mean"),
                        (F.col(f"std_{c}") if c in numeric else F.lit(None).cast("double")).alias("std"),
                    )
                    for c in df.columns
                ]
            )
        ).alias("r")
    ).select("r.*")
    quart = exact_quantiles(long_values(df, numeric), "value", [0.25, 0.5, 0.75], by=["column"])
    quart = quart.select(F.col("column").alias("column_name"), F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                         F.col("q2").alias("q75"))
    return stacked.join(quart, "column_name", "left").select(
        "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"), F.col("distinct").cast("long"),
        "min", "max", "mean", "std", "q25", "q50", "q75",
    )


def _profile_sql() -> str:
    cols = [f.name for f in SCHEMAS["usage_train"].fields]
    numeric = ["id", *USAGE_NUMERIC, USAGE_TARGET]
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in USAGE_NUMERIC else c
        if c in numeric:
            stats = (f"avg(v), stddev_samp(v), quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75)")
            mn = f"CAST(min(v) AS VARCHAR), CAST(max(v) AS VARCHAR)"
        else:
            stats = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
            mn = "min(v), max(v)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count(v) AS nulls, count(DISTINCT v) AS \"distinct\", "
            f"{mn}, {stats} FROM (SELECT {v} AS v FROM usage_train)"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT column_name, rows, nulls, \"distinct\", min, max, mean, std, q25, q50, q75 FROM (\n{body}\n) AS t(column_name, rows, nulls, \"distinct\", min, max, mean, std, q25, q50, q75)"


PROFILE_COLUMNS_SQL = _profile_sql()


def check_train_test_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Offending ids (duplicated in a table or present in both) and schema differences."""
    train = load(spark, root, "usage_train")
    test = spark.read.parquet(table_path(root, "usage_test"))
    problems = key_problems(train, test.select("id"), "id",
                            {"left_dup": "duplicate_in_train", "right_dup": "duplicate_in_test", "both": "in_both"})
    schema_rows = [(f"missing_in_test:{c}", None) for c in USAGE_FEATURES if c not in test.columns]
    if USAGE_TARGET in test.columns:
        schema_rows.append(("target_in_test", None))
    schema_df = spark.createDataFrame(schema_rows, "problem string, id bigint")
    return problems.select("problem", F.col("id").cast("long")).unionByName(schema_df)


def assert_aligned(problems: DataFrame) -> None:
    """Fail the calling job when the alignment check found anything."""
    found = problems.limit(5).collect()
    if found:
        raise ValueError(f"train/test alignment problems, e.g. {found}")


CHECK_TRAIN_TEST_ALIGNMENT_SQL = """
SELECT 'duplicate_in_train' AS problem, id FROM usage_train GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_in_test' AS problem, id FROM usage_test GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'in_both' AS problem, id FROM usage_train WHERE id IN (SELECT id FROM usage_test)
"""


def budget_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Does daily screen time cover social, gaming and work time on complete rows? Worst slack."""
    both = read_survey_bundle(spark, root)
    parts = ["social_media_hours", "gaming_hours", "work_study_hours"]
    total = "daily_screen_time_hours"
    complete = both.dropna(subset=[total, *parts])
    slack = F.col(total) - F.col(parts[0]) - F.col(parts[1]) - F.col(parts[2])
    return complete.groupBy("split").agg(
        F.count(F.lit(1)).alias("complete_rows"),
        F.count_if(slack < F.lit(-1e-10)).alias("violations"),
        F.min(slack).alias("min_slack"),
    ).withColumn("holds", F.col("violations") == 0)


BUDGET_CONSISTENCY_CHECK_SQL = f"""
WITH b AS ({READ_SURVEY_BUNDLE_SQL}),
c AS (SELECT split, daily_screen_time_hours - social_media_hours - gaming_hours - work_study_hours AS slack FROM b
      WHERE daily_screen_time_hours IS NOT NULL AND social_media_hours IS NOT NULL AND gaming_hours IS NOT NULL
        AND work_study_hours IS NOT NULL)
SELECT split, count(*) AS complete_rows, count(*) FILTER (WHERE slack < -1e-10) AS violations, min(slack) AS min_slack,
       count(*) FILTER (WHERE slack < -1e-10) = 0 AS holds
FROM c GROUP BY split
"""


def audit_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate feature rows within each table, shared ids, and test rows seen in train."""
    train = spark.read.parquet(table_path(root, "usage_train"))
    test = spark.read.parquet(table_path(root, "usage_test"))
    feats = USAGE_FEATURES
    tr_rows, te_rows = train.select(*feats), test.select(*feats)
    distinct_train = tr_rows.distinct()
    cond = None
    for c in feats:
        e = te_rows[c].eqNullSafe(distinct_train[c])
        cond = e if cond is None else cond & e
    seen = te_rows.join(distinct_train, cond, "left_semi")
    shared = train.select("id").distinct().join(test.select("id").distinct(), "id")
    # Six counts, each a scalar subquery of one aggregate.
    parts = {"a": train, "b": distinct_train, "c": test, "d": te_rows.distinct(), "e": shared, "f": seen}
    counts = spark.range(1).select(*[t.agg(F.count(F.lit(1))).scalar().alias(k) for k, t in parts.items()])
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train_duplicate_rows").alias("check_name"), (F.col("a") - F.col("b")).alias("value")),
                F.struct(F.lit("test_duplicate_rows").alias("check_name"), (F.col("c") - F.col("d")).alias("value")),
                F.struct(F.lit("shared_ids").alias("check_name"), F.col("e").alias("value")),
                F.struct(F.lit("test_rows_seen_in_train").alias("check_name"), F.col("f").alias("value")),
            )
        ).alias("r")
    ).select("r.check_name", F.col("r.value").cast("long").alias("value"))


_FEATS = ", ".join(USAGE_FEATURES)
_MATCH = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in USAGE_FEATURES)
AUDIT_OVERLAP_SQL = f"""
SELECT 'train_duplicate_rows' AS check_name, (SELECT count(*) FROM usage_train) - (SELECT count(*) FROM (SELECT DISTINCT {_FEATS} FROM usage_train)) AS value
UNION ALL
SELECT 'test_duplicate_rows', (SELECT count(*) FROM usage_test) - (SELECT count(*) FROM (SELECT DISTINCT {_FEATS} FROM usage_test))
UNION ALL
SELECT 'shared_ids', (SELECT count(DISTINCT id) FROM usage_train WHERE id IN (SELECT id FROM usage_test))
UNION ALL
SELECT 'test_rows_seen_in_train', (SELECT count(*) FROM usage_test s WHERE EXISTS (SELECT 1 FROM usage_train t WHERE {_MATCH}))
"""


# ------------------------------------------------------------------------------ features
def missing_budget_features(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value count and the time-budget residual, shares, exact-zero flag, slack, violation."""
    df = load(spark, root, "usage_train")
    parts = ["social_media_hours", "gaming_hours", "work_study_hours"]
    df = fx.missing_features(df, USAGE_FEATURES)
    df = fx.budget_features(df, "daily_screen_time_hours", parts)
    df = fx.slack_features(df, "daily_screen_time_hours", parts)
    return df.select("id", F.col("miss_count").cast("int"), "residual", "residual_share",
                     F.col("social_media_hours_share").alias("social_share"), "residual_zero", "slack", "violation")


def _miss_sql() -> str:
    terms = " + ".join(
        f"CAST(({c} IS NULL OR isnan({c})) AS INTEGER)" if c in USAGE_NUMERIC else f"CAST({c} IS NULL AS INTEGER)" for c in USAGE_FEATURES
    )
    return f"""
WITH b AS (SELECT id, {terms} AS miss_count,
    COALESCE(daily_screen_time_hours, 0) AS t,
    COALESCE(daily_screen_time_hours, 0) - COALESCE(social_media_hours, 0) - COALESCE(gaming_hours, 0) - COALESCE(work_study_hours, 0) AS residual,
    COALESCE(social_media_hours, 0) AS social,
    CASE WHEN daily_screen_time_hours IS NOT NULL AND social_media_hours IS NOT NULL AND gaming_hours IS NOT NULL AND work_study_hours IS NOT NULL
         THEN daily_screen_time_hours - social_media_hours - gaming_hours - work_study_hours END AS slack
  FROM usage_train)
SELECT id, CAST(miss_count AS INTEGER) AS miss_count, residual,
       CASE WHEN t = 0 THEN 0.0 ELSE residual / t END AS residual_share,
       CASE WHEN t = 0 THEN 0.0 ELSE social / t END AS social_share,
       residual = 0 AS residual_zero, slack, COALESCE(slack < -1e-10, false) AS violation
FROM b
"""


MISSING_BUDGET_FEATURES_SQL = _miss_sql()


def exact_value_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each DOUBLE feature as a two-decimal category string (half-even); NULL/NaN -> 'missing'."""
    df = load(spark, root, "usage_train")
    return df.select("id", *[fx.exact_value_category(c).alias(f"{c}_cat") for c in USAGE_NUMERIC])


EXACT_VALUE_CATEGORIES_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 'missing' ELSE CAST(CAST(round_even({c}, 2) AS DECIMAL(38, 2)) AS VARCHAR) END AS {c}_cat"
    for c in USAGE_NUMERIC
) + " FROM usage_train"


def _training_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified folds of the survey's training rows (by seed and id)."""
    train = load(spark, root, "usage_train")
    return splits.stratified_kfold(train, "id", USAGE_TARGET, FOLDS, SEED)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Fill NULL/NaN numerics of training rows with the median of the other folds, and of test
    rows with the median of all training rows."""
    both = read_survey_bundle(spark, root)
    folds = _training_folds(spark, root)
    rows = both.join(folds.withColumn("split", F.lit("train")), ["split", "id"], "left").fillna(-1, subset=["fold"])
    filled = enc.impute_median_by_fold(rows, USAGE_NUMERIC, "fold", list(range(FOLDS)))
    return filled.select("split", "id", *USAGE_NUMERIC)


def _impute_median_sql() -> str:
    folds = _stratified_folds_sql("usage_train", "addicted_label", FOLDS)
    meds = ", ".join(f"quantile_cont({c}, 0.5) FILTER (WHERE {c} IS NOT NULL) AS m_{c}" for c in USAGE_NUMERIC)
    fills = ", ".join(f"COALESCE(r.{c}, m.m_{c}) AS {c}" for c in USAGE_NUMERIC)
    return f"""
WITH f AS ({folds}),
b AS ({READ_SURVEY_BUNDLE_SQL}),
r AS (SELECT b.*, COALESCE(f.fold, -1) AS fold FROM b LEFT JOIN f ON b.split = 'train' AND b.id = f.id),
tr AS (SELECT * FROM r WHERE split = 'train'),
m AS (SELECT k.fit_fold, {meds.replace('quantile_cont(', 'quantile_cont(tr.')}
      FROM (SELECT unnest([-1, 0, 1, 2, 3, 4]) AS fit_fold) k JOIN tr ON tr.fold <> k.fit_fold GROUP BY k.fit_fold)
SELECT r.split, r.id, {fills} FROM r LEFT JOIN m ON m.fit_fold = r.fold
"""


IMPUTE_MEDIAN_SQL = _impute_median_sql()


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Share of training rows holding each exact category value, for every test row (unseen -> 0)."""
    train = load(spark, root, "usage_train")
    test = load(spark, root, "usage_test")
    out = enc.frequency_encode(train, test, USAGE_CATEGORICAL)
    return out.select("id", *[f"{c}_freq" for c in USAGE_CATEGORICAL])


FREQUENCY_ENCODE_SQL = "SELECT a.id, " + ", ".join(
    f"COALESCE((SELECT count(*) FROM usage_train f WHERE f.{c} IS NOT DISTINCT FROM a.{c}), 0) / (SELECT count(*) FROM usage_train) AS {c}_freq"
    for c in USAGE_CATEGORICAL
) + " FROM usage_test a"


def target_encode_apply(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed (m = 20) target mean of each category value learned on training rows, for test rows."""
    train = load(spark, root, "usage_train")
    test = load(spark, root, "usage_test")
    out = enc.target_encode(train, test, USAGE_CATEGORICAL, USAGE_TARGET, m=20.0)
    return out.select("id", *[f"{c}_te" for c in USAGE_CATEGORICAL])


TARGET_ENCODE_APPLY_SQL = "WITH p AS (SELECT avg(addicted_label) AS prior FROM usage_train) SELECT a.id, " + ", ".join(
    f"(COALESCE((SELECT sum(addicted_label) FROM usage_train f WHERE f.{c} IS NOT DISTINCT FROM a.{c}), 0) + 20 * p.prior)"
    f" / ((SELECT count(*) FROM usage_train f WHERE f.{c} IS NOT DISTINCT FROM a.{c}) + 20) AS {c}_te"
    for c in USAGE_CATEGORICAL
) + " FROM usage_test a, p"


def _cross_fit(spark: SparkSession, root: str, method: str) -> DataFrame:
    train = load(spark, root, "usage_train")
    folds = sealed_folds(spark, root)
    rows = train.join(folds.select("id", "fold"), "id").withColumn("_inner", F.pmod(F.col("id"), F.lit(5)).cast("int"))
    encoded = enc.cross_fit_encode(rows, USAGE_CATEGORICAL, [USAGE_TARGET], "fold", FOLDS, method=method, inner_col="_inner")
    names = [f"{c}_te" for c in USAGE_CATEGORICAL]
    zipped = encoded.select("id", F.posexplode(F.arrays_zip(*[F.col(n) for n in names])).alias("outer_fold", "z"))
    return zipped.select(F.col("outer_fold").cast("int"), "id", *[F.col(f"z.{n}").alias(n) for n in names])


def cross_fit_target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Cross-fitted encodings per outer fold: training rows from their other inner folds (id mod 5),
    held-out and holdout rows from all outer-training rows; smoothed with m = 20."""
    return _cross_fit(spark, root, "smoothed")


def auto_target_encode(spark: SparkSession, root: str) -> DataFrame:
    """As ``cross_fit_target_encode`` but with empirical-Bayes shrinkage toward the fitting mean."""
    return _cross_fit(spark, root, "bayes")


def _cross_fit_sql(method: str) -> str:
    folds = _sealed_folds_sql()
    cols = []
    for c in USAGE_CATEGORICAL:
        if method == "smoothed":
            val = f"(COALESCE(sum(t.y) FILTER (WHERE {c}_match), 0) + 20 * max(pr.prior)) / (count(*) FILTER (WHERE {c}_match) + 20)"
        else:
            n = f"count(*) FILTER (WHERE {c}_match)"
            mean_s = f"avg(t.y) FILTER (WHERE {c}_match)"
            s2s = f"var_pop(t.y) FILTER (WHERE {c}_match)"
            mean_t = "avg(t.y)"
            s2 = "var_pop(t.y)"
            lam = f"({n} * {s2}) / NULLIF({n} * {s2} + {s2s}, 0)"
            val = f"CASE WHEN {n} > 0 AND {lam} IS NOT NULL THEN {lam} * {mean_s} + (1 - {lam}) * {mean_t} ELSE {mean_t} END"
        cols.append(f"{val} AS {c}_te")
    matches = ", ".join(f"t.{c} IS NOT DISTINCT FROM r.{c} AS {c}_match" for c in USAGE_CATEGORICAL)
    return f"""
WITH fo AS ({folds}),
r AS (SELECT u.id, u.gender, u.stress_level, u.academic_work_impact, u.addicted_label AS y, fo.fold, u.id % 5 AS inner_fold
      FROM usage_train u JOIN fo ON u.id = fo.id),
o AS (SELECT unnest([0, 1, 2, 3, 4]) AS outer_fold),
pr AS (SELECT o.outer_fold, avg(r.y) AS prior FROM o JOIN r ON r.fold >= 0 AND r.fold <> o.outer_fold GROUP BY o.outer_fold),
pairs AS (
  SELECT o.outer_fold, r.id, t.y, {matches}
  FROM o CROSS JOIN r
  JOIN r AS t ON t.fold >= 0 AND t.fold <> o.outer_fold
     AND NOT (r.fold >= 0 AND r.fold <> o.outer_fold AND t.inner_fold = r.inner_fold)
)
SELECT CAST(t.outer_fold AS INTEGER) AS outer_fold, t.id, {', '.join(cols)}
FROM pairs t JOIN pr ON pr.outer_fold = t.outer_fold
GROUP BY t.outer_fold, t.id
"""


CROSS_FIT_TARGET_ENCODE_SQL = _cross_fit_sql("smoothed")
AUTO_TARGET_ENCODE_SQL = _cross_fit_sql("bayes")


def one_hot_low_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Long indicator rows for categories with at most eight levels; no level is dropped."""
    df = load(spark, root, "usage_train")
    return enc.one_hot_long(df, "id", USAGE_CATEGORICAL, 8)


ONE_HOT_LOW_CARDINALITY_SQL = """
WITH l AS (SELECT id, 'gender' AS feature, gender AS v FROM usage_train
           UNION ALL SELECT id, 'stress_level', stress_level FROM usage_train
           UNION ALL SELECT id, 'academic_work_impact', academic_work_impact FROM usage_train),
lv AS (SELECT DISTINCT feature, v AS level FROM l WHERE v IS NOT NULL),
ok AS (SELECT feature FROM lv GROUP BY feature HAVING count(*) <= 8)
SELECT l.id, l.feature, lv.level, CAST(COALESCE(l.v = lv.level, false) AS INTEGER) AS indicator
FROM l JOIN lv ON l.feature = lv.feature JOIN ok ON ok.feature = l.feature
"""


def mask_augment(spark: SparkSession, root: str, rate: float = 0.1, seed: int = SEED) -> DataFrame:
    """Blank each feature cell independently with probability ``rate`` (by seed, id and column)."""
    df = load(spark, root, "usage_train")
    return fx.mask_cells(df.select("id", *USAGE_FEATURES), "id", USAGE_FEATURES, rate, seed)
