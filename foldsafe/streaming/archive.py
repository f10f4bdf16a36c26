"""Incremental, restartable ingest of the score archive with Structured Streaming.

Scores arrive as files in any batching and in any order (late rows included). Each micro-batch
is handled in two idempotent steps inside ``foreachBatch``:

1. its raw rows land in a table partitioned by (task, model, split, batch id); a batch that is
   replayed after a stop overwrites its own partitions, so no row is ever counted twice;
2. the (task, model, split) partitions the batch touched are rebuilt from every landed row of
   those partitions: the current row per (task, model, seed, split, id) is the one with the
   latest ``archived_at`` (larger ``score_id`` on ties), and ``versions`` counts the key's rows.
   Only touched partitions are replaced (dynamic partition overwrite).

No watermark is used, so no late row is dropped; the stream's checkpoint records which files
have been taken, so a restart continues where the last committed batch ended.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import run_folder
from ..sources.tables import SCHEMAS

KEY = ["task", "model", "seed", "split", "id"]
PARTITIONS = ["task", "model", "split"]
CURRENT_COLUMNS = ["task", "model", "seed", "split", "id", "fold", "score", "proba", "archived_at", "versions"]

CURRENT_SCHEMA = StructType([*[f for f in SCHEMAS["model_scores"] if f.name != "score_id"], StructField("versions", LongType())])


def current_from_rows(rows: DataFrame) -> DataFrame:
    """Latest row per key (by archived_at, then score_id) and the key's row count.

    ``max_by`` is a partial aggregate: each task reduces its rows per key before the shuffle.
    """
    latest = F.max_by(F.struct("fold", "score", "proba", "archived_at"), F.struct("archived_at", "score_id"))
    agg = rows.groupBy(*KEY).agg(latest.alias("_c"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*KEY, "_c.fold", "_c.score", "_c.proba", "_c.archived_at", F.col("versions").cast("long"))


class ArchiveIngest:
    """The ``foreachBatch`` handler: land a batch, then rebuild the partitions it touched."""

    def __init__(self, landing: str, current: str):
        self.landing = landing
        self.current = current

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        landed = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        landed.write.mode("overwrite").partitionBy(*PARTITIONS, "batch_id").parquet(self.landing)
        current_from_rows(self.history(batch.select(*PARTITIONS).distinct())).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(self.current)

    def history(self, touched: DataFrame) -> DataFrame:
        """All landed rows of the touched (task, model, split) partitions.

        There is one triple per model run and split, a short list, and as literals they let the scan
        skip every other partition. The schema is given, since a model's name may look like a number.
        """
        spark = touched.sparkSession
        landed = spark.read.schema(SCHEMAS["model_scores"]).parquet(self.landing)
        same = [reduce(and_, [F.col(c) == row[c] for c in PARTITIONS]) for row in touched.collect()]
        return landed.filter(reduce(or_, same, F.lit(False)))


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                 files_per_batch: int | None = None):
    """Start (or resume) the ingest of score files under ``source_dir``; returns the query.

    The trigger is "available now": every file present is taken, in batches of
    ``files_per_batch`` files, and the query then stops. Running it again with the same
    ``out_dir`` resumes from the checkpoint and takes only new files.
    """
    reader = spark.readStream.schema(SCHEMAS["model_scores"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    handler = ArchiveIngest(f"{out_dir}/landing", f"{out_dir}/current")
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{out_dir}/current").select(*CURRENT_COLUMNS)


def resume_score_archive(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``model_scores`` of a data folder as a stream into a new (or given) run folder and
    return the current-score table."""
    out_dir = out_dir or run_folder(spark, "score_archive")
    start_ingest(spark, f"{root}/model_scores.parquet*", out_dir).awaitTermination()  # a file or a folder of part files
    return read_current(spark, out_dir)


RESUME_SCORE_ARCHIVE_SQL = """
SELECT task, model, seed, split, id,
       arg_max_null(fold, (archived_at, score_id)) AS fold, arg_max_null(score, (archived_at, score_id)) AS score,
       arg_max_null(proba, (archived_at, score_id)) AS proba, max(archived_at) AS archived_at, count(*) AS versions
FROM model_scores GROUP BY task, model, seed, split, id
"""
