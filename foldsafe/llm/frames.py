"""What the operators share: table access, intermediate tables, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpoint_root
from ..sources.tables import table_path

BATCH_BYTES = "16m"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs a
    re-read instead of the whole lineage, and the work above the table runs once.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for rows with whole texts.

    A task holds a batch several times over, in the JVM and in Python, so the session's batches are
    bounded in bytes here instead of by a number of rows that may be very long.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; NULL counts as empty.

    Texts without other characters take the fast built-in ``lower``, which agrees on them.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected links ``(a, b)``; one root per component.

    Each pass contracts the graph: a node joins the neighbour that comes first in an order drawn
    anew from a hash, unless it comes first itself. The random order shrinks chains and stars
    alike by a constant factor in expectation, so the passes grow with the logarithm of the nodes.
    All state is in tables; the driver only learns whether links are left.
    """
    links = written(links.select("a", "b").filter("a <> b").distinct(), "links")
    roots = None
    turn = 0
    while roots is None or not links.isEmpty():
        turn += 1
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))
        ends = links.select("a", "b").union(links.select("b", "a"))
        parents = written(
            ends.groupBy(F.col("a").alias("child")).agg(F.min(order(F.col("b"))).alias("first")).select(
                "child", F.least(F.col("first"), order(F.col("child")))["node"].alias("parent")),
            "parents")
        if roots is None:
            roots = parents.select(F.col("child").alias("node"), F.col("parent").alias("root"))
        else:
            roots = written(
                roots.join(parents, roots["root"] == parents["child"], "left").select(
                    "node", F.coalesce("parent", "root").alias("root")),
                "roots")
        to_a = parents.select(F.col("child").alias("a"), F.col("parent").alias("pa"))
        to_b = parents.select(F.col("child").alias("b"), F.col("parent").alias("pb"))
        links = written(
            links.join(to_a, "a").join(to_b, "b").filter("pa <> pb").select(
                F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links")
    return roots
