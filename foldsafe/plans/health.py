"""Jobs of the three-class health task (health_train / health_test): priors, roles, folds,
interaction features, vocabularies, fold-local encodings, scaling for neural inputs and shift audits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import scalar as fx
from ..functions.hashing import hash_sql
from ..operators.joins import with_constants
from ..operators import encoders as enc
from ..operators import splits
from ..operators.joins import join_on
from ..operators.quantiles import exact_quantiles
from ..sources.tables import HEALTH_CATEGORICAL, HEALTH_CLASSES, HEALTH_NUMERIC, HEALTH_TARGET, load, union_splits

SEED = 42
FOLDS = 5
SIGNAL_PREFIXES = ("sleep", "stress", "bmi", "heart")


def _both(spark: SparkSession, root: str) -> DataFrame:
    """Train and test rows tagged ``train`` / ``test``, NaN read as NULL."""
    return fx.nan_to_null(union_splits({"train": load(spark, root, "health_train"), "test": load(spark, root, "health_test")}))


def class_priors(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each stored class label."""
    train = load(spark, root, "health_train")
    counts = train.groupBy(HEALTH_TARGET).agg(F.count(F.lit(1)).alias("rows"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    return with_constants(counts, total).select(HEALTH_TARGET, "rows", (F.col("rows") / F.col("_n")).alias("share"))


CLASS_PRIORS_SQL = """
SELECT health_condition, count(*) AS rows, count(*) / (SELECT count(*) FROM health_train) AS share
FROM health_train GROUP BY health_condition
"""


def class_fold_priors(spark: SparkSession, root: str) -> DataFrame:
    """Class shares within each stratified fold, next to the overall shares (fold NULL)."""
    train = load(spark, root, "health_train")
    folds = splits.stratified_kfold(train, "id", HEALTH_TARGET, FOLDS, SEED)
    j = train.select("id", HEALTH_TARGET).join(folds, "id")
    counts = j.rollup("fold", HEALTH_TARGET).agg(F.count(F.lit(1)).alias("rows")).filter(F.col(HEALTH_TARGET).isNotNull())
    totals = j.rollup("fold").agg(F.count(F.lit(1)).alias("_n"))
    return join_on(counts, totals, ["fold"]).select("fold", HEALTH_TARGET, "rows", (F.col("rows") / F.col("_n")).alias("share"))


def feature_roles(spark: SparkSession, root: str, prefixes=SIGNAL_PREFIXES) -> DataFrame:
    """Role of each column (id, target, numeric, categorical) and whether it is in the signal
    subset: features named with one of the prefixes, or every feature if fewer than 8 match."""
    schema = spark.read.parquet(f"{root.rstrip('/')}/health_train.parquet").schema
    rows = []
    numeric_types = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    for f in schema.fields:
        role = "id" if f.name == "id" else "target" if f.name == HEALTH_TARGET else (
            "numeric" if isinstance(f.dataType, numeric_types) else "categorical")
        rows.append((f.name, role))
    features = [n for n, r in rows if r in ("numeric", "categorical")]
    matched = {n for n in features if n.startswith(tuple(prefixes))}
    signal = set(features) if len(matched) < 8 else matched
    return spark.createDataFrame([(n, r, n in signal) for n, r in rows], "column_name string, role string, signal boolean")


def stratified_kfold(spark: SparkSession, root: str, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Shuffled stratified folds of the health rows, reproducible from the seed."""
    return splits.stratified_kfold(load(spark, root, "health_train"), "id", HEALTH_TARGET, k, seed)


def _strat_sql(k: int, seed: int = SEED) -> str:
    h = hash_sql(seed, "id")
    return f"""
WITH base AS (SELECT id, health_condition AS y, {h} AS h FROM health_train),
p AS (SELECT id, y, row_number() OVER (PARTITION BY y ORDER BY h, id) - 1 AS pos FROM base),
s AS (SELECT y, count(*) AS m FROM base GROUP BY y),
b AS (SELECT y, COALESCE(sum(m) OVER (ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM s)
SELECT p.id, CAST((b.before + p.pos) % {k} AS INTEGER) AS fold FROM p JOIN b ON p.y = b.y
"""


STRATIFIED_KFOLD_SQL = _strat_sql(FOLDS)


def stratified_split(spark: SparkSession, root: str, fraction: float = 0.5, seed: int = SEED) -> DataFrame:
    """Exact-size stratified calibration / decision halves."""
    return splits.stratified_split(load(spark, root, "health_train"), "id", HEALTH_TARGET, fraction, seed)


def _split_sql(seed: int = SEED) -> str:
    h = hash_sql(seed, "id")
    return f"""
WITH base AS (SELECT id, health_condition AS y, {h} AS h FROM health_train),
p AS (SELECT id, y, row_number() OVER (PARTITION BY y ORDER BY h, id) - 1 AS pos FROM base),
c AS (SELECT y, count(*) AS n, count(*) // 2 AS fl, count(*) % 2 AS rem FROM base GROUP BY y),
t AS (SELECT (2 * sum(n) + 2) // 4 - sum(fl) AS extra FROM c),
q AS (SELECT c.y, c.fl + CASE WHEN c.rem > 0 AND row_number() OVER (ORDER BY c.rem DESC, c.y) <= t.extra THEN 1 ELSE 0 END AS q FROM c, t)
SELECT p.id, CASE WHEN p.pos < q.q THEN 'calibration' ELSE 'decision' END AS part FROM p JOIN q ON p.y = q.y
"""


STRATIFIED_SPLIT_SQL = _split_sql()


def health_interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Hinge distances, products, log terms, a category cross and fine / coarse bmi bins."""
    both = _both(spark, root)
    return both.select(
        "split",
        "id",
        fx.hinge("sleep_duration", 7, "abs").alias("sleep_gap"),
        fx.hinge("sleep_duration", 7, "below").alias("sleep_short"),
        fx.hinge("bmi", 25, "above").alias("bmi_over"),
        (F.col("step_count") * F.col("exercise_duration")).alias("steps_x_ex"),
        fx.log1p_positive("step_count").alias("log_steps"),
        fx.cross_category(["stress_level", "diet_type"], "_", "Missing").alias("stress_diet"),
        F.round(F.col("bmi"), 4).alias("bmi_fine"),
        fx.coarse_bin("bmi", 2).cast("long").alias("bmi_coarse"),
    )


HEALTH_INTERACTION_FEATURES_SQL = """
WITH b AS (SELECT 'train' AS split, * EXCLUDE (health_condition) FROM health_train UNION ALL SELECT 'test' AS split, * FROM health_test)
SELECT split, id, abs(sleep_duration - 7) AS sleep_gap,
       CASE WHEN sleep_duration IS NOT NULL THEN greatest(7 - sleep_duration, 0) END AS sleep_short,
       CASE WHEN bmi IS NOT NULL THEN greatest(bmi - 25, 0) END AS bmi_over, step_count * exercise_duration AS steps_x_ex,
       CASE WHEN step_count IS NOT NULL THEN ln(1 + greatest(step_count, 0)) END AS log_steps,
       COALESCE(stress_level, 'Missing') || '_' || COALESCE(diet_type, 'Missing') AS stress_diet,
       round(bmi, 4) AS bmi_fine, CAST(floor(bmi / 2) AS BIGINT) AS bmi_coarse
FROM b
"""


def _class_name(c: str) -> str:
    return c.replace("-", "_")


def multiclass_target_encode(spark: SparkSession, root: str, cols=("diet_type", "stress_level")) -> DataFrame:
    """One-vs-rest empirical-Bayes encodings, one column per (feature, class), fitted on the other
    folds (id mod 5); unseen values get the fitting rows' class prior."""
    train = load(spark, root, "health_train")
    rows = train.withColumn("fold", F.pmod(F.col("id"), F.lit(FOLDS)).cast("int"))
    ys = []
    for c in HEALTH_CLASSES:
        name = _class_name(c)
        rows = rows.withColumn(name, (F.col(HEALTH_TARGET) == c).cast("double"))
        ys.append(name)
    encoded = enc.cross_fit_encode(rows, list(cols), ys, "fold", FOLDS, method="bayes", suffix="")
    outs = [F.element_at(F.col(f"{c}_{y}"), F.col("fold") + 1).alias(f"{c}_{y}") for c in cols for y in ys]
    return encoded.select("id", *outs)


def _mc_sql(cols=("diet_type", "stress_level")) -> str:
    sel = []
    for c in cols:
        for k in HEALTH_CLASSES:
            y = f"(t.health_condition = '{k}')::INTEGER"
            m = f"t.{c} IS NOT DISTINCT FROM r.{c}"
            n = f"count(*) FILTER (WHERE {m})"
            mean_s = f"avg({y}) FILTER (WHERE {m})"
            s2s = f"var_pop({y}) FILTER (WHERE {m})"
            mean_t, s2 = f"avg({y})", f"var_pop({y})"
            lam = f"(({n}) * {s2}) / NULLIF(({n}) * {s2} + {s2s}, 0)"
            sel.append(f"CASE WHEN {n} > 0 AND {lam} IS NOT NULL THEN {lam} * {mean_s} + (1 - {lam}) * {mean_t} ELSE {mean_t} END AS {c}_{_class_name(k)}")
    return f"""
SELECT r.id, {', '.join(sel)}
FROM health_train r JOIN health_train t ON t.id % 5 <> r.id % 5
GROUP BY r.id, {', '.join('r.' + c for c in cols)}
"""


MULTICLASS_TARGET_ENCODE_SQL = _mc_sql()


def shared_vocabulary_codes(spark: SparkSession, root: str) -> DataFrame:
    """One vocabulary over train and test: codes 1.. by code point, NULL code 0, cardinalities."""
    train = load(spark, root, "health_train")
    test = load(spark, root, "health_test")
    return enc.shared_vocabulary([train, test], HEALTH_CATEGORICAL).select("feature", "value", "code", "cardinality")


def _long_sql(table_cols: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM {table_cols}" for c in HEALTH_CATEGORICAL)


SHARED_VOCABULARY_CODES_SQL = f"""
WITH v AS (SELECT DISTINCT feature, value FROM ({_long_sql('health_train')} UNION ALL {_long_sql('health_test')})),
c AS (SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) AS INTEGER) AS code FROM v WHERE value IS NOT NULL),
k AS (SELECT feature, CAST(count(*) AS INTEGER) AS cardinality FROM c GROUP BY feature)
SELECT c.feature, c.value, c.code, k.cardinality FROM c JOIN k USING (feature)
UNION ALL
SELECT DISTINCT v.feature, NULL AS value, 0 AS code, k.cardinality FROM v JOIN k USING (feature)
"""


def quantile_bins(spark: SparkSession, root: str, probs=(0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """bmi bin by interpolated training quantile edges (duplicates removed), right-closed, NULL kept."""
    both = _both(spark, root)
    edges = enc.quantile_edges(both.filter(F.col("split") == "train"), "bmi", probs)
    return with_constants(both, edges).select("split", "id", enc.bin_by_edges(F.col("bmi"), F.col("edges")).alias("bmi_bin"))


QUANTILE_BINS_SQL = """
WITH e AS (SELECT list_distinct(quantile_cont(bmi, [0.2, 0.4, 0.6, 0.8])) AS edges FROM health_train),
b AS (SELECT 'train' AS split, id, bmi FROM health_train UNION ALL SELECT 'test', id, bmi FROM health_test)
SELECT split, id, CASE WHEN bmi IS NULL THEN NULL ELSE CAST(len(list_filter(e.edges, lambda x: x < bmi)) AS INTEGER) END AS bmi_bin FROM b, e
"""


def mask_uncommon(spark: SparkSession, root: str) -> DataFrame:
    """Codes of category values present in both tables (sorted, from 1); other values and NULL 0."""
    train = load(spark, root, "health_train")
    test = load(spark, root, "health_test")
    codes = enc.common_value_codes(train, test, HEALTH_CATEGORICAL)
    both = union_splits({"train": train.drop(HEALTH_TARGET), "test": test})
    # The code table holds one row per distinct common value, so it stays small next to the rows.
    coded = enc.apply_codes(both, codes, HEALTH_CATEGORICAL, unknown=0)
    return coded.select("split", "id", *HEALTH_CATEGORICAL)


def _mask_uncommon_sql() -> str:
    com = " UNION ALL ".join(
        f"(SELECT '{c}' AS feature, {c} AS value FROM health_train WHERE {c} IS NOT NULL"
        f" INTERSECT SELECT '{c}', {c} FROM health_test WHERE {c} IS NOT NULL)"
        for c in HEALTH_CATEGORICAL
    )
    sel = ", ".join(
        f"COALESCE((SELECT code FROM codes WHERE feature = '{c}' AND value = b.{c}), 0)::INTEGER AS {c}" for c in HEALTH_CATEGORICAL
    )
    return f"""
WITH common AS ({com}),
codes AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS code FROM common),
b AS (SELECT 'train' AS split, * EXCLUDE (health_condition) FROM health_train UNION ALL SELECT 'test', * FROM health_test)
SELECT split, id, {sel} FROM b
"""


MASK_UNCOMMON_SQL = _mask_uncommon_sql()


def class_weights(spark: SparkSession, root: str, multipliers=None) -> DataFrame:
    """Balanced row weight ``n / (K n_c)``, optionally times a per-class factor."""
    train = load(spark, root, "health_train")
    w = enc.class_weight_table(train, HEALTH_TARGET, multipliers)
    # One row per class: bounded by the label vocabulary.
    return train.join(F.broadcast(w), HEALTH_TARGET).select("id", "weight")


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT health_condition, count(*) AS nc FROM health_train GROUP BY 1),
t AS (SELECT sum(nc) AS n, count(*) AS k FROM c)
SELECT h.id, t.n / (t.k * c.nc) AS weight FROM health_train h JOIN c USING (health_condition), t
"""


def neural_inputs(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Rows with ``bounded``, ``periodic`` and ``normalised`` numeric features, scaled by the rows of ``fit``."""
    stats = enc.robust_scale_stats(fit, HEALTH_NUMERIC)
    wide = stats.withColumn("column", F.concat(F.lit("st_"), "column")).groupBy().pivot(
        "column", [f"st_{c}" for c in HEALTH_NUMERIC]
    ).agg(F.first(F.struct("median", "iqr", "half_range")))
    # One row of per-column statistics: a fixed-size broadcast.
    j = with_constants(rows, wide)
    bounded = [
        fx.smooth_bound(enc.robust_scaled(F.col(c), F.col(f"st_{c}.median"), F.col(f"st_{c}.iqr"), F.col(f"st_{c}.half_range")))
        for c in HEALTH_NUMERIC
    ]
    out = j.select(*rows.columns, F.array(*bounded).alias("bounded"))
    periodic = F.flatten(F.transform("bounded", lambda b: F.array(*fx.periodic_terms(b))))
    return out.select("*", periodic.alias("periodic"), fx.l2_normalize_array(F.col("bounded")).alias("normalised"))


def neural_input_features(spark: SparkSession, root: str) -> DataFrame:
    """Robust-scaled (median / IQR, fallbacks), smoothly bounded, periodic and L2-normalised
    numeric health features, fitted on the training rows, for every row of both tables."""
    both = _both(spark, root)
    return neural_inputs(both, both.filter(F.col("split") == "train")).select("split", "id", "bounded", "periodic", "normalised")


def _neural_sql() -> str:
    st = ", ".join(
        f"quantile_cont({c}, 0.5) AS med_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr_{c}, (max({c}) - min({c})) / 2 AS hr_{c}"
        for c in HEALTH_NUMERIC
    )
    bs = []
    for c in HEALTH_NUMERIC:
        s = (f"COALESCE(CASE WHEN s.iqr_{c} > 0 THEN (b.{c} - s.med_{c}) / s.iqr_{c} WHEN s.hr_{c} > 0 THEN (b.{c} - s.med_{c}) / s.hr_{c}"
             f" WHEN b.{c} IS NOT NULL THEN 0.0 END, 0.0)")
        bs.append(f"({s}) / sqrt(1 + pow(({s}) / 3, 2))")
    per = ", ".join(f"sin(pi() * {f} * x), cos(pi() * {f} * x)" for f in (0.5, 1.0, 2.0))
    return f"""
WITH s AS (SELECT {st} FROM health_train),
b AS (SELECT 'train' AS split, * EXCLUDE (health_condition) FROM health_train UNION ALL SELECT 'test', * FROM health_test),
v AS (SELECT split, id, [{', '.join(bs)}] AS bounded FROM b, s)
SELECT split, id, bounded, flatten(list_transform(bounded, lambda x: [{per}])) AS periodic,
       CASE WHEN sqrt(list_sum(list_transform(bounded, lambda x: x * x))) = 0 THEN bounded
            ELSE list_transform(bounded, lambda x: x / sqrt(list_sum(list_transform(bounded, lambda y: y * y)))) END AS normalised
FROM v
"""


NEURAL_INPUT_FEATURES_SQL = _neural_sql()


def distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: Jensen-Shannon distance (base 2) of train vs test bin shares, null rates, means.

    Numeric bins: ten bins by interpolated train deciles (duplicates removed, open outer bins,
    right-closed) plus a NULL bin; strings: one bin per stored value plus NULL.
    """
    both = _both(spark, root)
    deciles = [i / 10 for i in range(1, 10)]
    long_num = both.select(
        "split", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in HEALTH_NUMERIC])).alias("kv")
    ).select("split", "kv.*")
    # Deciles of every numeric feature in one grouped pass over the long training rows.
    q = exact_quantiles(long_num.filter(F.col("split") == "train"), "x", deciles, by=["feature"])
    edge_rows = q.select("feature", F.array_sort(F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(len(deciles))]))).alias("edges"))
    # One edge row per numeric feature: a fixed, tiny table.
    binned_num = long_num.join(F.broadcast(edge_rows), "feature").select(
        "split", "feature", enc.bin_by_edges(F.col("x"), F.col("edges")).cast("string").alias("bin"), "x"
    )
    long_cat = both.select(
        "split", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("bin")) for c in HEALTH_CATEGORICAL])).alias("kv")
    ).select("split", "kv.feature", "kv.bin", F.lit(None).cast("double").alias("x"))
    binned = binned_num.unionByName(long_cat)
    cells = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("split") == "train").alias("_tr"), F.count_if(F.col("split") == "test").alias("_te")
    )
    totals = binned.groupBy("feature").agg(
        F.count_if(F.col("split") == "train").alias("_ntr"), F.count_if(F.col("split") == "test").alias("_nte"),
        F.count_if((F.col("split") == "train") & F.col("bin").isNull()).alias("_nul_tr"),
        F.count_if((F.col("split") == "test") & F.col("bin").isNull()).alias("_nul_te"),
        F.avg(F.when(F.col("split") == "train", F.col("x"))).alias("mean_train"),
        F.avg(F.when(F.col("split") == "test", F.col("x"))).alias("mean_test"),
    )
    j = cells.join(totals, "feature")
    p, q = F.col("_tr") / F.col("_ntr"), F.col("_te") / F.col("_nte")
    m = (p + q) / 2

    def term(a):
        return F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))

    jsd = j.groupBy("feature").agg(F.sum(0.5 * term(p) + 0.5 * term(q)).alias("_jsd"))
    return jsd.join(totals, "feature").select(
        "feature",
        F.sqrt(F.greatest(F.col("_jsd"), F.lit(0.0))).alias("js"),
        (F.col("_nul_tr") / F.col("_ntr")).alias("null_rate_train"),
        (F.col("_nul_te") / F.col("_nte")).alias("null_rate_test"),
        "mean_train",
        "mean_test",
    )


def _shift_sql() -> str:
    dec = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"
    edges = " UNION ALL ".join(f"SELECT '{c}' AS feature, list_distinct(quantile_cont({c}, {dec})) AS edges FROM health_train" for c in HEALTH_NUMERIC)
    num = " UNION ALL ".join(f"SELECT split, '{c}' AS feature, {c} AS x FROM b" for c in HEALTH_NUMERIC)
    cat = " UNION ALL ".join(f"SELECT split, '{c}' AS feature, {c} AS bin, NULL::DOUBLE AS x FROM b" for c in HEALTH_CATEGORICAL)
    return f"""
WITH b AS (SELECT 'train' AS split, * EXCLUDE (health_condition) FROM health_train UNION ALL SELECT 'test', * FROM health_test),
e AS ({edges}),
n AS (SELECT n.split, n.feature, CASE WHEN n.x IS NULL THEN NULL ELSE CAST(len(list_filter(e.edges, lambda v: v < n.x)) AS VARCHAR) END AS bin, n.x
      FROM ({num}) n JOIN e USING (feature)),
a AS (SELECT * FROM n UNION ALL {cat}),
t AS (SELECT feature, count(*) FILTER (WHERE split = 'train') AS ntr, count(*) FILTER (WHERE split = 'test') AS nte,
             count(*) FILTER (WHERE split = 'train' AND bin IS NULL) AS nultr, count(*) FILTER (WHERE split = 'test' AND bin IS NULL) AS nulte,
             avg(x) FILTER (WHERE split = 'train') AS mean_train, avg(x) FILTER (WHERE split = 'test') AS mean_test FROM a GROUP BY feature),
c AS (SELECT feature, bin, count(*) FILTER (WHERE split = 'train') AS tr, count(*) FILTER (WHERE split = 'test') AS te FROM a GROUP BY feature, bin),
s AS (SELECT c.feature, c.tr / t.ntr AS p, c.te / t.nte AS q FROM c JOIN t USING (feature)),
j AS (SELECT feature, sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
                      + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) AS jsd FROM s GROUP BY feature)
SELECT feature, sqrt(greatest(jsd, 0)) AS js, nultr / ntr AS null_rate_train, nulte / nte AS null_rate_test, mean_train, mean_test
FROM j JOIN t USING (feature)
"""


DISTRIBUTION_SHIFT_SQL = _shift_sql()
