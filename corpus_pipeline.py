"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept. ``run`` writes every stage's result to the
shared checkpoint folder before the next one starts, so a run that lost executors repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsafe.llm import exact_dedup, language_id, packing, quality, simhash
from foldsafe.llm.frames import table, written

LEAST_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language that at least half of their letters are in."""
    model = language_id.train(docs.filter(~language_id.held_out()))
    return language_id.label_spans(docs, model).filter(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SHARE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifiers find more likely good than bad."""
    log_odds = quality.train(written(quality.features(docs), "quality-views"), table(spark, sf_dir, "labels"))
    return quality.score_quality(quality.features(docs, keep="*"), log_odds).filter("good").select("row.*")


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("exact dedup", unique_texts),
    ("SimHash near-dedup", distinct_texts),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
