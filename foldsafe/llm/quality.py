"""Text quality by co-training: two classifiers that see different things teach each other.

One view is the content: which letters follow each other, how characters of different classes mix, and
how much the words repeat. The other is the page's
metadata: source size, length, language and layout. Both start from the labelled documents. In each
round either classifier labels the documents of which it is most certain, and the other one learns
from them, unless it leans the other way: what one view cannot see must not unteach the other. At the
end a regression on labelled documents that neither has learned from weighs the two log-odds, and
their sum scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import map_texts, table, written

PAIR_BUCKETS = 64
GRAM_BUCKETS = 128
MAX_TEACHING_ROWS = 50_000
ROUNDS = 2
CERTAIN = 0.98


def _byte_classes() -> np.ndarray:
    """Eight classes of bytes: lower case, upper case, digit, space, line break, full stop or comma, other ASCII, beyond ASCII."""
    classes = np.full(256, 6, np.uint8)
    classes[128:] = 7
    for number, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,"]):
        classes[list(members)] = number
    return classes


BYTE_CLASSES = _byte_classes()
FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)


def _gram_rates(raw: np.ndarray) -> np.ndarray:
    """How often runs of three bytes fall in each hash bucket, upper case folded.

    The scale is logarithmic, so that the letters of one word repeated often do not outweigh everything else.
    """
    if len(raw) < 3:
        return np.zeros(GRAM_BUCKETS)
    folded = FOLDED[raw]
    codes = ((folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(2654435761)) >> np.uint32(25)
    return np.log1p(np.bincount(codes, minlength=GRAM_BUCKETS) * (GRAM_BUCKETS / len(codes)))


def _repetition(text: str) -> list[float]:
    """Share of distinct words, the same on a logarithmic scale that long texts do not lower, and share of words equal to the one before."""
    words = text.lower().split()
    if len(words) < 2:
        return [1.0, 1.0, 0.0]
    distinct = len(set(words))
    return [distinct / len(words), float(np.log(distinct) / np.log(len(words))), sum(map(eq, words, islice(words, 1, None))) / (len(words) - 1)]


def views(text: str) -> tuple[list[float], list[float]]:
    """The content view and the layout part of the metadata view of a whole text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size = max(1, len(raw))
    classes = BYTE_CLASSES[raw]
    pairs = np.bincount(classes[:-1] * np.uint8(8) + classes[1:], minlength=PAIR_BUCKETS) if len(raw) > 1 else np.zeros(PAIR_BUCKETS)
    lines, words = 1 + text.count("\n"), 1 + int((classes == 3).sum())
    layout = [np.log1p(len(raw)), np.log1p(lines), np.log(size / lines), np.log(size / words), len(text) / size]
    content = [*(pairs / size).tolist(), *_gram_rates(raw).tolist(), *_repetition(text)]
    return content, [float(x) for x in layout]


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source", keep: str | None = None) -> DataFrame:
    """``row`` (the kept columns), ``doc_id`` and the two views ``content`` and ``page`` of every document.

    The size of a source is its number of documents in ``docs``; an unknown source has size 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    one_of = lambda name, n: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (F.pmod(F.xxhash64(F.col(name)), F.lit(n)) == i).cast("double"))
    rows = docs.select(
        F.struct(keep or id_col).alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"),
        F.concat(one_of(lang_col, 8), one_of(source_col, 16)).alias("origin"), F.col(source_col).alias("source"))
    sizes = written(docs.groupBy(F.col(source_col).alias("source")).agg(F.log1p(F.count("*")).alias("size")), "source-sizes")
    rows = rows.join(sizes.filter("source is not null"), "source", "left").select(
        "row", "doc_id", "text", F.concat("origin", F.array(F.coalesce("size", F.lit(0.0)))).alias("origin"))
    schema = T.StructType([rows.schema["row"], rows.schema["doc_id"], *T.StructType.fromDDL("content array<float>, layout array<double>"), rows.schema["origin"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [views(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([content for content, _ in seen], pa.list_(pa.float32())),
                 pa.array([layout for _, layout in seen], pa.list_(pa.float64())), batch.column(3)], schema.names)

    return map_texts(rows, run, schema).select("row", "doc_id", "content", F.concat("layout", "origin").alias("page"))


def _log_odds(view: str, weights: tuple[list[float], float]) -> Column:
    products = F.zip_with(F.col(view), F.array(*[F.lit(w) for w in weights[0]]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(float(weights[1])), lambda total, x: total + x)


def _fit(rows: DataFrame, view: str) -> tuple[list[float], float]:
    """A logistic regression on one view: its weights and intercept."""
    model = LogisticRegression(maxIter=30, regParam=0.001).fit(rows.select(array_to_vector(F.col(view)).alias("features"), "label"))
    return model.coefficients.toArray().tolist(), float(model.intercept)


def _bounded(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows at most, picked by a hash of their id."""
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1.0 else rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(seen: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> Column:
    """A column expression over ``content`` and ``page``: the log-odds that a document is good.

    ``seen`` is a written table of features. A fit reads at most about ``MAX_TEACHING_ROWS`` labelled and
    as many pseudo-labelled rows. Repeated labels of a document count by their smallest; NULL labels
    and ids count as none. Without labels of both classes every document has log-odds 0.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc_id")).agg(
        F.min(label_col).cast("double").alias("label"))
    rows = written(seen.select("doc_id", "content", "page").join(known, "doc_id", "left"), "co-training")
    labelled = rows.filter("label is not null")
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    taught = written(_bounded(labelled.filter(~apart), MAX_TEACHING_ROWS), "labelled")
    judged = _bounded(labelled.filter(apart), MAX_TEACHING_ROWS)
    if taught.select("label").distinct().count() < 2 or judged.select("label").distinct().count() < 2:
        return F.lit(0.0)
    pool = rows.filter("label is null").drop("label")
    lessons = {"content": taught, "page": taught}
    for turn in range(ROUNDS + 1):
        models = {view: _fit(lessons[view], view) for view in lessons}
        if turn == ROUNDS:
            break
        bar = float(np.log(CERTAIN / (1 - CERTAIN)))
        for teacher, pupil in (("content", "page"), ("page", "content")):
            odds, own = _log_odds(teacher, models[teacher]), _log_odds(pupil, models[pupil])
            certain = pool.withColumn("odds", odds).filter((F.abs("odds") > bar) & (F.col("odds") * own > 0)).withColumn(
                "label", (F.col("odds") > 0).cast("double"))
            lessons[pupil] = written(taught.unionByName(_bounded(certain, MAX_TEACHING_ROWS).drop("odds")), "lessons")
    both = F.array(*[_log_odds(view, models[view]) for view in models])
    weights, shift = _fit(judged.select("label", both.alias("both")), "both")
    return sum((_log_odds(view, models[view]) * weight for view, weight in zip(models, weights)), F.lit(shift))


def score_quality(seen: DataFrame, log_odds: Column) -> DataFrame:
    """``quality`` from 0 to 1 and whether the document is ``good``, that is not below one half."""
    return seen.withColumn("quality", 1 / (1 + F.exp(-log_odds))).withColumn("good", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the table of labels."""
    seen = written(features(table(spark, data_dir, "documents")), "quality-views")
    return score_quality(seen, train(seen, table(spark, data_dir, "labels"))).select("doc_id", "quality", "good")
