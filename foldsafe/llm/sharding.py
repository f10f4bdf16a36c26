"""Balanced shards of documents whose copies stay together, by Karmarkar-Karp differencing.

All copies of a text form an indivisible group. Each group starts as a partition of its own: its bytes
in one shard, nothing in the others. Differencing repeatedly takes the two partitions with the largest
spread and adds them in opposite order, fullest on emptiest, until one is left. Blocks of groups are
differenced in parallel tasks; what a block leaves is again a partial partition, and those are
differenced in the same way, level by level.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import table, written

BLOCK_ROWS = 10_000
SLOT_ROWS = 4_096


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, one a row: the final column of every entry, and the final sums."""
    count, shards = sums.shape
    orders = list(np.argsort(-sums, axis=1, kind="stable"))
    parts = [row[order] for row, order in zip(sums, orders)]
    queue = [(int(part[-1] - part[0]), number) for number, part in enumerate(parts)]
    heapq.heapify(queue)
    merges = []
    while len(queue) > 1:
        (_, left), (_, right) = heapq.heappop(queue), heapq.heappop(queue)
        total = parts[left] + parts[right][::-1]
        order = np.argsort(-total, kind="stable")
        merges.append((left, right, order))
        parts[left] = parts[right] = None
        parts.append(total[order])
        heapq.heappush(queue, (int(parts[-1][-1] - parts[-1][0]), len(parts) - 1))
    columns: list[np.ndarray | None] = [None] * len(parts)
    columns[-1] = np.arange(shards)
    for number in range(len(merges) - 1, -1, -1):  # from the last merge back to the single groups
        left, right, order = merges[number]
        placed = np.empty(shards, np.int64)
        placed[order] = columns[count + number]
        columns[left], columns[right] = placed, placed[::-1]
    final = np.empty((count, shards), np.int64)
    for number in range(count):
        final[number, orders[number]] = columns[number]
    return final, parts[-1]


def balance(parts: DataFrame, shards: int) -> DataFrame:
    """``(item, places)``: the shard that each entry of an item's ``sums`` goes to."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for at in range(0, len(frame), BLOCK_ROWS):
                part = frame.iloc[at:at + BLOCK_ROWS]
                places, total = difference(np.stack(part["sums"].to_numpy()).astype(np.int64))
                left = [total.tolist()] + [None] * (len(part) - 1)
                yield pd.DataFrame({"item": part["item"], "places": places.tolist(), "block": uuid.uuid4().hex, "total": left})

    solved = written(parts.mapInPandas(blocks, "item string, places array<int>, block string, total array<long>"), "partitions")
    above = solved.filter("total is not null").select(F.col("block").alias("item"), F.col("total").alias("sums"))
    count = above.count()
    if count <= 1:
        return solved.select("item", "places")
    outer = balance(above.repartition(-(-count // BLOCK_ROWS)), shards).select(
        F.col("item").alias("block"), F.col("places").alias("outer_places"))
    return solved.join(outer, "block").select(
        "item", F.transform("places", lambda place: F.element_at("outer_places", place + 1)).alias("places"))


def numbered(rows: DataFrame, by: str, count: int) -> DataFrame:
    """Add ``slot``: positions from 0 without a gap in each value of ``by``, few as those may be.

    Rows fall into small buckets by hash; a bucket's rows follow those of all buckets before it.
    """
    buckets = max(1, count // SLOT_ROWS)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(buckets)))
    earlier = Window.partitionBy(by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = written(rows.groupBy(by, "bucket").count(), "bucket-sizes").select(
        by, "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(by, "bucket").orderBy("doc_id", "size", "text_crc32")
    return rows.withColumn("inside", F.row_number().over(inside)).join(before, [by, "bucket"]).withColumn(
        "slot", F.col("before") + F.col("inside") - 1).drop("bucket", "before", "inside")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one; NULL has none and is kept apart from empty texts only
    by its id. Documents with equal texts share a shard. Repeated rows each take a slot. The law
    is ``bytes``: the shards' sizes are as equal as the groups allow, so ``grown_shard`` is NULL.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("item")), "sized-documents")
    sums = F.concat(F.array("bytes"), F.array_repeat(F.lit(0).cast("long"), shards - 1))
    groups = rows.groupBy("item").agg(F.sum("size").alias("bytes")).select("item", sums.alias("sums"))
    places = written(balance(groups, shards).select("item", F.col("places")[0].alias("shard")), "places")
    placed = written(rows.join(places, "item").drop("item"), "placed-documents")
    return numbered(placed, "shard", placed.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id", slots_per_file: int = 100_000) -> None:
    """Write the documents below ``path``, a folder for each shard, each file in the order of its slots."""
    rows = docs.join(placed.select(F.col("doc_id").alias(id_col), "shard", "slot"), id_col)
    rows.repartition("shard", F.floor(F.col("slot") / slots_per_file)).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_documents(table(spark, data_dir, "documents"))
