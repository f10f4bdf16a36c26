"""Typed readers for the workflow's input tables.

Each table has an explicit schema: reading with it fails fast on a missing column instead of
silently inferring, and lets the Parquet scan prune columns and push filters. NaN in floating
columns is turned into NULL on read where a job asks for it, so a single missing marker exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import nan_to_null

D, S, L, I, B = T.DoubleType(), T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()

# Feature roles of the binary survey task.
USAGE_NUMERIC = [
    "age",
    "daily_screen_time_hours",
    "social_media_hours",
    "gaming_hours",
    "work_study_hours",
    "sleep_hours",
    "notifications_per_day",
    "app_opens_per_day",
    "weekend_screen_time",
]
USAGE_CATEGORICAL = ["gender", "stress_level", "academic_work_impact"]
USAGE_FEATURES = [
    "age",
    "gender",
    "daily_screen_time_hours",
    "social_media_hours",
    "gaming_hours",
    "work_study_hours",
    "sleep_hours",
    "notifications_per_day",
    "app_opens_per_day",
    "weekend_screen_time",
    "stress_level",
    "academic_work_impact",
]
USAGE_TARGET = "addicted_label"

# Feature roles of the three-class health task; class order is fixed.
HEALTH_NUMERIC = ["sleep_duration", "heart_rate", "bmi", "calorie_expenditure", "step_count", "exercise_duration", "water_intake"]
HEALTH_CATEGORICAL = ["stress_level", "physical_activity_level", "diet_type", "gender", "smoking_alcohol", "sleep_quality"]
HEALTH_TARGET = "health_condition"
HEALTH_CLASSES = ["at-risk", "fit", "unhealthy"]

# Feature roles of the regression task.
EXAM_NUMERIC = ["age", "study_hours", "class_attendance", "sleep_hours"]
EXAM_CATEGORICAL = ["gender", "course", "internet_access", "sleep_quality", "study_method", "facility_rating", "exam_difficulty"]
EXAM_TARGET = "exam_score"


def _schema(fields: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_USAGE_TYPES = {c: D for c in USAGE_NUMERIC} | {c: S for c in USAGE_CATEGORICAL}

SCHEMAS: dict[str, T.StructType] = {
    "usage_train": _schema([("id", L)] + [(c, _USAGE_TYPES[c]) for c in USAGE_FEATURES] + [(USAGE_TARGET, I)]),
    "usage_test": _schema([("id", L)] + [(c, _USAGE_TYPES[c]) for c in USAGE_FEATURES]),
    "health_train": _schema([("id", L)] + [(c, D) for c in HEALTH_NUMERIC] + [(c, S) for c in HEALTH_CATEGORICAL] + [(HEALTH_TARGET, S)]),
    "health_test": _schema([("id", L)] + [(c, D) for c in HEALTH_NUMERIC] + [(c, S) for c in HEALTH_CATEGORICAL]),
    "exam_train": _schema(
        [("id", L), ("age", D), ("gender", S), ("course", S), ("study_hours", D), ("class_attendance", D), ("internet_access", S),
         ("sleep_hours", D), ("sleep_quality", S), ("study_method", S), ("facility_rating", S), ("exam_difficulty", S), ("exam_score", D)]
    ),
    "store_daily": _schema([("id", L), ("date", T.DateType()), ("store_nbr", I), ("family", S), ("sales", D), ("onpromotion", I)]),
    "oil_price": _schema([("date", T.DateType()), ("price", D)]),
    "holiday_events": _schema(
        [("date", T.DateType()), ("type", S), ("locale", S), ("locale_name", S), ("description", S), ("transferred", B)]
    ),
    "team_seasons": _schema(
        [("season_id", L), ("country", S), ("team_code", S), ("confederation_name", S), ("region_name", S), ("tournament_id", S),
         ("year", I), ("matches_played", I), ("total_goals", I), ("stage_reached", S)]
    ),
    "tournaments": _schema([("tournament_id", S), ("year", I), ("confederation_name", S), ("host_code", S), ("winner_code", S)]),
    "match_results": _schema(
        [("match_id", L), ("match_date", T.DateType()), ("confederation_name", S), ("tournament_name", S), ("home_team_code", S),
         ("away_team_code", S), ("home_team_score", I), ("away_team_score", I), ("neutral", B)]
    ),
    "model_scores": _schema(
        [("score_id", L), ("task", S), ("model", S), ("seed", I), ("fold", I), ("split", S), ("id", L), ("score", D),
         ("proba", T.ArrayType(D, True)), ("archived_at", T.TimestampNTZType())]
    ),
    "documents": _schema([("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)]),
    "project_files": _schema([("file_id", L), ("path", S), ("content", S)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    dates: Sequence[str] = (),
    nan_as_null: bool = False,
) -> DataFrame:
    """Read CSV (with header), JSON or Parquet, chosen by ``fmt`` or the path's extension.

    With a schema, the stored columns must include every schema column (else the read fails);
    ``columns`` keeps a subset (pruned at the scan); ``dates`` parses string columns as dates.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "json" if path.endswith(".json") else "parquet")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        df = reader.csv(path)
    elif fmt == "json":
        df = (reader.schema(schema) if schema is not None else reader).json(path)
    else:
        df = reader.parquet(path)
        if schema is not None:
            stored = {f.name: f.dataType for f in df.schema.fields}
            missing = [f.name for f in schema.fields if f.name not in stored]
            if missing:
                raise ValueError(f"{path}: missing columns {missing}")
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if stored[f.name] != f.dataType else F.col(f.name)
                             for f in schema.fields])
    if columns is not None:
        df = df.select(*columns)
    for c in dates:
        df = df.withColumn(c, F.to_date(F.col(c)))
    return nan_to_null(df) if nan_as_null else df


def load(spark: SparkSession, root: str, name: str, nan_as_null: bool = False) -> DataFrame:
    """Read one named table of a data folder with its explicit schema."""
    return read_table(spark, table_path(root, name), schema=SCHEMAS.get(name), nan_as_null=nan_as_null)


def union_splits(tables: dict[str, DataFrame], split_col: str = "split") -> DataFrame:
    """Stack tables by column name, tagging each row with its table's name; absent columns are NULL."""
    out = None
    for name, df in tables.items():
        tagged = df.select(F.lit(name).alias(split_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def load_bundle(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    features: Sequence[str],
    target: str,
    schema: T.StructType,
    id_col: str = "id",
) -> DataFrame:
    """One typed table of labelled and unlabelled rows tagged ``train`` / ``test``.

    Fails if a table is missing or lacks a feature, or if the unlabelled table carries the target.
    NaN becomes NULL; text is left exactly as stored.
    """
    train = spark.read.parquet(train_path)
    test = spark.read.parquet(test_path)
    for name, df, need in (("train", train, [id_col, *features, target]), ("test", test, [id_col, *features])):
        missing = [c for c in need if c not in df.columns]
        if missing:
            raise ValueError(f"{name} table lacks columns {missing}")
    if target in test.columns:
        raise ValueError("unlabelled table must not contain the target")
    types = {f.name: f.dataType for f in schema.fields}

    def typed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return df.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])

    both = union_splits({"train": typed(train, [id_col, *features, target]), "test": typed(test, [id_col, *features])})
    return nan_to_null(both.select("split", id_col, *features, target))
