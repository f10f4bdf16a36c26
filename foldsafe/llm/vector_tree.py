"""Approximate nearest neighbours by a tree of k-means clusters.

A bounded sample of the vectors is split into clusters, these into smaller ones, and every vector goes to the
leaf whose centres it is nearest to on the way down. A query takes the nodes from a priority queue, best
inner product with the centre first, and so meets the leaves in its own order. How many it visits is
calibrated: a bounded sample of the queries is answered by brute force over all vectors, and visits widen
until the wanted share of these answers lies in visited leaves. Without clusters in the data that takes most
leaves; the more structure the vectors have, the fewer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import table, written

SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 256
BRANCHES = 8
LEAF_SAMPLE = 512
FIRST_VISITS = 2
WANTED_RECALL = 0.95
BLOCK_ROWS = 8_192
ROUNDS = 12


@dataclass
class Tree:
    """Centres of all nodes and the children of each; a node without children is a leaf. Node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=lambda: [[]])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre, level by level."""
        place = np.zeros(len(vectors), np.int32)
        for node, below in enumerate(self.children):  # parents come before their children
            if below and len(here := np.flatnonzero(place == node)):
                place[here] = np.array(below, np.int32)[_nearest(vectors[here], self.centres[below])]
        return place

    def visits(self, queries: np.ndarray, most: int) -> np.ndarray:
        """For each query the first ``most`` leaves in the order of best-bin-first traversal."""
        order = np.empty((len(queries), most), np.int32)
        for row, score in enumerate((-queries @ self.centres.T).tolist()):
            queue, seen = [(score[0], 0)], 0
            while seen < most:
                _, node = heapq.heappop(queue)
                if not self.children[node]:
                    order[row, seen] = node
                    seen += 1
                for child in self.children[node]:
                    heapq.heappush(queue, (score[child], child))
        return order

    @property
    def leaves(self) -> int:
        return sum(not below for below in self.children)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres * centres).sum(1) / 2, axis=1)


def grow_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE) -> Tree:
    """Split nodes by k-means while they hold more than ``leaf_sample`` vectors of the sample that differ."""
    random = np.random.default_rng(0)
    tree = Tree(sample.mean(0, keepdims=True) if len(sample) else np.zeros((1, sample.shape[1])))
    centres, waiting = [tree.centres[0]], [(0, sample)]
    for node, members in waiting:
        distinct = np.unique(members, axis=0) if len(members) > leaf_sample else members[:1]
        if len(distinct) < 2:
            continue
        middle = distinct[random.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(ROUNDS):
            own = _nearest(members, middle)
            middle = np.stack([members[own == number].mean(0) for number in np.unique(own)])
        own = _nearest(members, middle)
        for number in np.unique(own) if len(np.unique(own)) > 1 else ():
            tree.children[node].append(len(centres))
            waiting.append((len(centres), members[own == number]))
            centres.append(middle[number])
            tree.children.append([])
    tree.centres = np.stack(centres)
    return tree


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(row, vec_id, vector)`` of the vectors that take part, as a written table; ``row`` tells repeated ids apart.

    Rows without an id, and vectors that are NULL, zero or hold a NULL or non-finite component, are left
    out. Shorter vectors are filled up with zeros, which changes no inner product.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    kept = written(kept, "vectors")
    shortest, longest = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest == longest:
        return kept
    element = kept.schema["vector"].dataType.elementType
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast(element), F.lit(longest) - F.size("vector")))
    return written(kept.withColumn("vector", filled), "vectors")


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(flat) else np.zeros((len(column), 1))


def _collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors of a bounded sample."""
    found = rows.select("row", "vector").toArrow().combine_chunks()
    return found["row"].to_numpy(), _matrix(pa.concat_arrays(found["vector"].chunks or [pa.array([], pa.list_(pa.float64()))]))


def _best(queries: np.ndarray, own: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors: query, vector and score. Equal vectors score alike, ties go to the smaller id."""
    rough = queries @ vectors.T
    bar = np.partition(rough, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    at, found = np.nonzero(rough >= (bar - slack)[:, None])
    other = own[at] != row[found]
    at, found = at[other], found[other]
    score = np.concatenate([np.einsum("ij,ij->i", queries[at[i:i + 65_536]], vectors[found[i:i + 65_536]]) for i in range(0, len(at), 65_536)] or [np.zeros(0)])
    order = np.lexsort((ids[found], -score, at))
    at, found, score = at[order], found[order], score[order]
    member = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[member], found[member], score[member]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def calibrated_visits(tree: Tree, indexed: DataFrame, queries: DataFrame, k: int, wanted_recall: float) -> int:
    """The number of leaves to visit, from a bounded sample of queries answered by brute force over all vectors."""
    asked = max(1, queries.count())
    own, sample = _collected(queries.sample(min(1.0, CALIBRATION_QUERIES / asked), seed=1))
    if not len(own):
        return tree.leaves

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ids, leaf = (batch.column(i).to_numpy() for i in (0, 1, 3))
            at, found, score = _best(sample, own, row, ids, _matrix(batch.column(2)), k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, row[found], ids[found], leaf[found], score)], ["asker", "row", "vec_id", "leaf", "score"])

    found = indexed.select("row", "vec_id", "vector", "leaf").mapInArrow(search, "asker long, row long, vec_id long, leaf int, score double")
    exact = _ranked(found, k).select("asker", "leaf").toPandas()  # at most k rows a sampled query
    order = tree.visits(sample, tree.leaves)
    needed = np.argmax(order[exact.asker] == exact.leaf.to_numpy()[:, None], axis=1)
    covered = np.cumsum(np.bincount(needed, minlength=tree.leaves)) / max(1, len(needed))
    return int(np.searchsorted(covered, min(wanted_recall, 1.0)) + 1) if len(needed) else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, wanted_recall: float = WANTED_RECALL, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the k largest inner products of each query, ties to the smaller id.

    Both inputs are ``usable_vectors``, the queries a part of the vectors; a query never finds its own row.
    The tree is fitted on about ``sample_rows`` vectors and holds all of them. Leaves of any size are cut
    into blocks, and each block meets the queries that visit its leaf, in blocks as well.
    """
    _, sample = _collected(vectors.sample(min(1.0, sample_rows / max(1, vectors.count())), seed=0))
    tree = grow_tree(sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(_matrix(batch.column(2))))], ["row", "vec_id", "vector", "leaf"])

    element = vectors.schema["vector"].dataType.simpleString()
    indexed = written(vectors.mapInArrow(place, f"row long, vec_id long, vector {element}, leaf int"), "vector-tree")
    most = calibrated_visits(tree, indexed, queries, k, wanted_recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = tree.visits(_matrix(batch.column(2)), most)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order), pa.list_(pa.int32()))], ["row", "vec_id", "vector", "leaves"])

    routed = written(queries.mapInArrow(route, f"row long, vec_id long, vector {element}, leaves array<int>"), "routes")
    sizes = F.broadcast(indexed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")))  # a row a leaf
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    spread = lambda blocks: F.pmod(F.xxhash64("row"), blocks)
    index = written(indexed.join(sizes, "leaf").groupBy("leaf", spread(F.col("blocks")).alias("block")).agg(
        F.collect_list(F.struct("row", "vec_id", "vector")).alias("members")), "leaf-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, askers in zip(*batch.columns):
                row, ids, found_in = (members.values.field(i) for i in range(3))
                own, names, asking, bar = (askers.values.field(i) for i in range(4))
                row, ids, own, names, bar = (x.to_numpy(zero_copy_only=False) for x in (row, ids, own, names, bar))
                at, found, score = _best(_matrix(asking), own, row, ids, _matrix(found_in), k)
                can = score >= bar[at]
                at, found, score = at[can], found[can], score[can]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[at], names[at], row[found], ids[found], score)],
                                                 ["asker", "query_id", "row", "vec_id", "score"])

    def visit(asked: DataFrame) -> DataFrame:
        """The best rows of the leaves that ``(row, vec_id, vector, bar, leaf)`` asks for, if they score ``bar`` or more."""
        blocks = asked.join(sizes, "leaf").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).groupBy(
            "leaf", "block", spread(F.lit(query_blocks)).alias("query_block")).agg(F.collect_list(F.struct("row", "vec_id", "vector", "bar")).alias("askers"))
        return index.join(blocks, ["leaf", "block"]).select("members", "askers").mapInArrow(
            search, "asker long, query_id long, row long, vec_id long, score double")

    # The k best rows of the first leaves set the bar that rows of all further leaves have to reach.
    none = F.lit(float("-inf"))
    first = written(_ranked(visit(routed.select(
        "row", "vec_id", "vector", none.alias("bar"), F.explode(F.slice("leaves", 1, FIRST_VISITS)).alias("leaf"))), k), "first-visits")
    bars = first.filter(F.col("rank") == k).select(F.col("asker").alias("row"), F.col("score").alias("bar"))
    further = visit(routed.join(bars, "row", "left").select(
        "row", "vec_id", "vector", F.coalesce("bar", none).alias("bar"),
        F.explode(F.slice("leaves", FIRST_VISITS + 1, max(1, most - FIRST_VISITS))).alias("leaf")))
    return _ranked(first.drop("rank").unionByName(further), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, found through the tree, of every embedding whose id is divisible by 20."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
