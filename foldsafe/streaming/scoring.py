"""Score survey rows as they arrive with a saved model.

Feature preparation and classifier are one fitted pipeline. It is saved and loaded again before it scores, so
what scores new rows is what was stored. The prepared features of a row come from that row and from what was
learned on the labelled table, never from other arriving rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import run_folder
from ..sources.tables import SCHEMAS, USAGE_CATEGORICAL, USAGE_FEATURES, USAGE_NUMERIC, USAGE_TARGET, load

SEED, TREES, DEPTH = 42, 40, 5
SCORES = "id bigint, score double"


def survey_pipeline() -> Pipeline:
    """Missing flags, median fills and category codes, then boosted trees; unknown and missing categories share a code."""
    flags = ", ".join(f"CAST({c} IS NULL OR isnan({c}) AS DOUBLE) AS {c}_missing" for c in USAGE_NUMERIC)
    filled, coded = [f"{c}_filled" for c in USAGE_NUMERIC], [f"{c}_code" for c in USAGE_CATEGORICAL]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {flags} FROM __THIS__"),
        Imputer(inputCols=USAGE_NUMERIC, outputCols=filled, strategy="median"),
        StringIndexer(inputCols=USAGE_CATEGORICAL, outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*filled, *coded, *[f"{c}_missing" for c in USAGE_NUMERIC]], outputCol="features"),
        GBTClassifier(labelCol=USAGE_TARGET, featuresCol="features", maxIter=TREES, maxDepth=DEPTH, stepSize=0.1, seed=SEED),
    ])


def save_model(labelled: DataFrame, path: str) -> None:
    """Fit feature preparation and classifier on labelled rows and save both as one model."""
    survey_pipeline().fit(labelled.filter(F.col(USAGE_TARGET).isNotNull())).write().save(path)


def start_scoring(spark: SparkSession, source: str, model_path: str, out_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Score every file that ``source`` holds and stop; a later run with the same ``out_dir`` takes new files only.

    The file sink lists a batch's files in its log when the batch is complete, so a batch that is repeated after a
    stop adds no row twice.
    """
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(SCHEMAS["usage_test"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.parquet(source).select("id", *USAGE_FEATURES)
    scored = model.transform(arriving).select("id", vector_to_array("probability")[1].alias("score"))
    return (scored.writeStream.format("parquet").option("path", f"{out_dir}/scores").option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def score_arriving_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Probability of label 1 for every unlabelled respondent, read as a stream."""
    out_dir = out_dir or run_folder(spark, "arriving_rows")
    save_model(load(spark, root, "usage_train"), f"{out_dir}/model")
    start_scoring(spark, f"{root}/usage_test.parquet*", f"{out_dir}/model", out_dir).awaitTermination()  # a file or a folder of part files
    return spark.read.schema(SCORES).parquet(f"{out_dir}/scores")
