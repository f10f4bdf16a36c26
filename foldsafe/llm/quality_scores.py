"""Honest quality scores: no document is scored by a fit that saw a label of its own text.

Texts are dealt into folds by their hash, so exact copies share a fold. Each fold's documents, labelled
or not, are scored by a logistic regression on the labelled documents of the other folds. Only what the
whole text shows is used; source and language are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import roc_auc
from ..session import run_folder
from ..sources.reports import write_report
from .frames import map_texts, table, written
from .quality import views

FOLDS = 3


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fold, features`` of every document; a NULL text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.pmod(F.xxhash64(text), F.lit(FOLDS)).cast("int").alias("fold"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [content + layout for content, layout in (views(text.as_py()) for text in batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(seen, pa.list_(pa.float32()))], ["doc_id", "fold", "features"])

    return map_texts(rows, run, "doc_id long, fold int, features array<float>")


def cross_fit_scores(seen: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``doc_id, score, label``: the probability that a document's label is 1, from the labels of the other folds.

    ``seen`` is a written table of ``text_features``. NULL labels, and labels of unknown documents, teach
    nothing; repeated labels of a document count by their smallest. Where the other folds hold labels of
    one class or none, the score is their smoothed share of label 1.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(
        F.min(label_col).cast("double").alias("label"))
    taught = written(seen.join(known, "doc_id").select("fold", "label", array_to_vector("features").alias("features")), "labelled-texts")
    counts = {(row.fold, row.label): row["count"] for row in taught.groupBy("fold", "label").count().collect()}
    score = F.lit(None).cast("double")
    for fold in range(FOLDS):
        bad, good = (sum(n for (other, label), n in counts.items() if other != fold and label == wanted) for wanted in (0.0, 1.0))
        if bad and good:
            model = LogisticRegression(maxIter=50, regParam=0.001).fit(taught.filter(F.col("fold") != fold))
            weights = F.array(*[F.lit(float(weight)) for weight in model.coefficients])
            products = F.zip_with("features", weights, lambda value, weight: value * weight)
            chance = 1 / (1 + F.exp(-F.aggregate(products, F.lit(float(model.intercept)), lambda total, x: total + x)))
        else:
            chance = F.lit((good + 1) / (bad + good + 2))
        score = F.when(F.col("fold") == fold, chance).otherwise(score)
    return seen.select("doc_id", score.alias("score")).join(known, "doc_id", "left")


def document_quality_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quality score of every document; ``report`` in the output folder holds the ROC AUC over the labelled ones."""
    seen = written(text_features(table(spark, data_dir, "documents")), "text-features")
    scored = written(cross_fit_scores(seen, table(spark, data_dir, "labels")), "quality-scores")
    write_report(roc_auc(scored.filter("label IS NOT NULL"), "label", "score"), f"{out_dir or run_folder(spark, 'document_quality')}/report")
    return scored.select("doc_id", "score")
