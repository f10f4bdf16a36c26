"""Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs to it.

Leaves are ranked within their tree, and every node is labelled with the interval ``[lo, hi)`` of leaf
ranks that it covers. At level n all intervals start at multiples of 8**n, so a level is a set of buckets:
the parent of a node is the one interval of its bucket that contains the node's, and the node's siblings
are what is left of the parent's interval on both sides. Trees are built upwards by grouping buckets and
read downwards by containment joins; no group holds more than eight nodes, whatever the size of a tree.

Each partition of the dataset (its language here) has a tree of its own, and the roots of these trees are
the leaves of one more. A changed partition thus leaves the others' trees as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import ascii_lower, table, written

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of a record: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for NULL."""
    spelled = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in spelled]), 256)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """The leaves with ``lo``, the rank from 0 within their ``tree``, and ``size``, the tree's number of leaves.

    Rows are dealt by range and sorted where they are, so a tree of any size is spread over tasks; only the
    number of rows of each tree in each partition is summed up.
    """
    place = F.monotonically_increasing_id()
    ordered = written(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", place).withColumn(
            "part", F.shiftright("place", 33)), "ordered-leaves")
    parts = ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(offsets, ["tree", "part"]).withColumn("lo", F.col("place") + F.col("offset")).drop("place", "part", "offset")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes ``(tree, size, lo, hi, digest)``, a table a level, from the leaves ``(tree, size, lo, digest)`` up.

    A tree ends at the level where one node covers it; a lone leaf is its own root.
    """
    levels = [leaves.select("tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest")]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while FAN_OUT ** (len(levels) - 1) < largest:
        width = FAN_OUT ** len(levels)
        run = F.array_sort(F.collect_list(F.struct("lo", "digest")))
        nodes = levels[-1].filter(F.col("hi") - F.col("lo") < F.col("size")).groupBy(
            "tree", "size", (F.col("lo") - F.col("lo") % width).alias("start")).agg(F.max("hi").alias("hi"), run.alias("run"))
        levels.append(written(nodes.select(
            "tree", "size", F.col("start").alias("lo"), "hi", F.sha2(F.array_join("run.digest", ""), 256).alias("digest")), "tree-level"))
    return levels


def attach_ancestors(levels: list[DataFrame]) -> DataFrame:
    """``(tree, lo, root, steps)`` of every leaf: its tree's root and, level by level upwards, the digests
    ``before`` and ``after`` it among the nodes of its parent."""
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    done = None
    for level, nodes in reversed(list(enumerate(levels))):
        tops = nodes.filter(F.col("hi") - F.col("lo") == F.col("size")).select(
            "tree", "lo", "hi", F.col("digest").alias("root"), no_steps.alias("steps"))
        if done is None:
            done = tops
            continue
        width = FAN_OUT ** (level + 1)
        bucket = lambda lo: F.floor(lo / width).cast("long")
        nodes = nodes.filter(F.col("hi") - F.col("lo") < F.col("size"))
        runs = nodes.groupBy("tree", bucket(F.col("lo")).alias("bucket")).agg(F.collect_list(F.struct("lo", "hi", "digest")).alias("nodes"))
        parents = done.select(F.col("tree").alias("above"), F.col("lo").alias("from"), F.col("hi").alias("to"), "root", "steps")
        inside = F.array_sort(F.filter("nodes", lambda node: (node["lo"] >= F.col("from")) & (node["hi"] <= F.col("to"))))
        held = runs.join(parents, (F.col("tree") == F.col("above")) & (F.col("bucket") == bucket(F.col("from")))).select(
            "tree", "root", "steps", inside.alias("nodes"))
        siblings = lambda chosen: F.array_join(F.transform(F.filter("nodes", chosen), lambda node: node["digest"]), "")
        step = F.struct(siblings(lambda node: node["hi"] <= F.col("node.lo")).alias("before"),
                        siblings(lambda node: node["lo"] >= F.col("node.hi")).alias("after"))
        below = held.select("*", F.explode("nodes").alias("node")).select(
            "tree", "node.lo", "node.hi", "root", F.concat(F.array(step), "steps").alias("steps"))
        done = below.unionByName(tops)
        if level:
            done = written(done, "tree-paths")
    return done.drop("hi")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings on the way up."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def build_manifest(leaves: DataFrame, partition: str, order: list[str]) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and ``steps``, their siblings up to the root.

    ``leaves`` has a ``digest``; each value of ``partition``, NULL included, has its own tree, whose leaves
    stand in the given order, and the trees follow each other by that value in UTF-8 bytes, NULL first.
    Rows that repeat a key are ordered by their digest; rows that are equal in everything are separate
    leaves. Other columns pass through. An empty table has no root and gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    leaves = written(ranked(leaves.withColumn("tree", named), [*order, "digest"]), "leaves")
    trees = written(attach_ancestors(build_levels(leaves)), "leaf-paths")
    roots = trees.filter("lo = 0").select(F.col("tree").alias("name"), F.lit("").alias("tree"), F.col("root").alias("digest"))
    roots = written(ranked(roots, ["name"]), "roots")
    upper = attach_ancestors(build_levels(roots)).select("lo", "root", F.col("steps").alias("upper"))
    tops = written(roots.join(upper, "lo").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "upper"), "upper-paths")
    joined = leaves.join(trees.drop("root"), ["tree", "lo"]).join(tops, "tree")
    return joined.withColumn("steps", F.concat("steps", "upper")).drop("tree", "lo", "size", "upper")


def verified_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents, checked against copies of which a third may have changed.

    The checked copy of a document has its text in lower case (A-Z) where three divides the CRC-32 of
    its id. ``folded_root`` is what its digest and the original siblings lead to, and ``verified`` tells
    whether that is the root.
    """
    fields = [F.col(name) for name in FIELDS]
    changed = F.when(F.col("text").isNotNull(), ascii_lower(F.col("text")))
    seen = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, record_digest([*fields[:-1], changed]))
    leaves = written(docs.select("doc_id", "lang", record_digest(fields).alias("digest"), seen.alias("seen")), "digests")
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    return build_manifest(leaves, "lang", ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("seen", "digest"), F.col("steps")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verified manifest of all documents."""
    return verified_manifest(table(spark, data_dir, "documents"))
