"""Exact top-k inner-product search over an impact-ordered index, one score level at a time.

Vectors become integers, ``floor(scale * x)``. The index cuts them into blocks; in a block every
component is a posting (dimension, row, value) and the postings lie in segments of descending
size. A block of queries processes the segments in that order. What is still unread can change a
score by at most its largest size times the query's weights at the unread components, so after
each segment every score has an upper and a lower bound. A search stops only when these bounds
prove that few rows can still be members; those rows are then scored exactly.

Query blocks meet index blocks through a join on the query block's number: each task holds one
pair of blocks, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import table, written

INDEX_ROWS = 8192
QUERY_ROWS = 1024
SEGMENTS = 4
SCALE = 64


def quantised_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``(vec_id, parts)``, one row per id; of an id given several times the smallest vector counts.

    Rows without an id, and vectors that are NULL or hold a NULL or non-finite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.filter(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), parts.alias("parts")).groupBy("vec_id").agg(F.min("parts").alias("parts"))


def build_index(quantised: DataFrame) -> DataFrame:
    """Index blocks: row ids in ascending order and postings by descending size, as raw arrays."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for width, same in frame.groupby(frame["parts"].map(len)):
                same = same.sort_values("vec_id")
                for at in range(0, len(same), INDEX_ROWS):
                    part = same.iloc[at:at + INDEX_ROWS]
                    values = np.stack(part["parts"].to_numpy()).astype(np.int64).ravel() if width else np.zeros(0, np.int64)
                    order = np.argsort(-np.abs(values), kind="stable")
                    yield pd.DataFrame({
                        "width": [width], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                        "postings": [order.astype(np.int32).tobytes()], "impacts": [values[order].tobytes()]})

    return quantised.mapInPandas(blocks, "width int, ids binary, postings binary, impacts binary")


def _search(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, postings: np.ndarray, impacts: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of each query's k best rows of one index block: query position, row, exact score."""
    rows, width = len(ids), queries.shape[1]
    k = min(k, rows)
    values = np.zeros(rows * width, np.int64)
    values[postings] = impacts
    values = values.reshape(rows, width)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(impacts).max(initial=0)) * width
    kind = np.float32 if largest < 2**22 else np.float64 if largest < 2**51 else np.int64
    weights, sizes = queries.astype(kind), np.abs(queries).astype(kind)
    scores = np.zeros((len(queries), rows), kind)
    unread = np.ones((rows, width), kind)
    itself = own[:, None] == ids[None, :]
    edges = np.linspace(0, len(postings), SEGMENTS + 1).astype(int)
    for start, end in zip(edges[:-1], edges[1:]):
        segment = np.zeros(rows * width, kind)
        segment[postings[start:end]] = impacts[start:end]
        scores += weights @ segment.reshape(rows, width).T
        unread.reshape(-1)[postings[start:end]] = 0
        if end == len(postings):
            break
        slack = sizes @ unread.T * kind(abs(int(impacts[end])))
        sure = np.where(itself, -largest - 1, scores - slack)
        bar = np.partition(sure, rows - k, axis=1)[:, rows - k]
        possible = (scores + slack >= bar[:, None]) & ~itself
        if possible.sum() <= 4 * k * len(queries):
            break
    else:
        end = len(postings)
    if end == len(postings):  # every score is exact: ties go to the smaller id, which is the smaller row
        ranked = np.where(itself, np.int64(-2**62), scores.astype(np.int64) * rows - np.arange(rows)) if largest * rows < 2**61 else None
        if ranked is None:
            best = np.stack([np.lexsort((np.arange(rows), -scores[q].astype(np.int64), itself[q]))[:k] for q in range(len(queries))])
        else:
            best = np.argpartition(ranked, rows - k, axis=1)[:, rows - k:]
        possible = np.zeros(scores.shape, bool)
        np.put_along_axis(possible, best, True, axis=1)
        possible &= ~itself
    at, row = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[at[i:i + 65_536]], values[row[i:i + 65_536]])
                            for i in range(0, len(at), 65_536)] or [np.zeros(0, np.int64)])
    return at, row, exact


def top_k(queries: DataFrame, quantised: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest scores of each query, ties to the smaller id.

    Both inputs are ``(vec_id, parts)``. A query never finds its own id and is compared with the
    vectors of its own length. With fewer than k such vectors it returns all of them.
    """
    number = max(1, -(-queries.count() // QUERY_ROWS))
    asked = queries.groupBy(F.size("parts").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias("query_block")).agg(
        F.collect_list(F.struct("vec_id", "parts")).alias("queries"))
    index = written(build_index(quantised), "vector-index")
    pairs = index.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))).join(
        asked, ["width", "query_block"]).select("width", "ids", "postings", "impacts", "queries").repartition(
        max(1, min(4096, number * 16)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, postings, impacts, block in zip(*batch.columns):
                own = block.values.field("vec_id").to_numpy(zero_copy_only=False)
                parts = block.values.field("parts").flatten().to_numpy(zero_copy_only=False).reshape(len(own), width.as_py())
                ids = np.frombuffer(ids.as_py(), np.int64)
                at, row, score = _search(parts, own, ids, np.frombuffer(postings.as_py(), np.int32),
                                         np.frombuffer(impacts.as_py(), np.int64), k)
                best = np.lexsort((row, -score, at))
                at, row, score = at[best], row[best], score[best]
                place = np.arange(len(at)) - np.searchsorted(at, at)
                member = place < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[at[member]]), pa.array(ids[row[member]]), pa.array(score[member])], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    quantised = written(quantised_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    return top_k(quantised.filter("vec_id % 20 = 0"), quantised)


EMBEDDING_NEIGHBOURS_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS p FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
     s AS (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.p::DOUBLE[], c.p::DOUBLE[])::BIGINT AS score
           FROM v q JOIN v c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM s QUALIFY rank <= 20
"""
