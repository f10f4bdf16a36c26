"""Exact deduplication: a Bloom filter of repeated hashes decides which rows have to move.

The first pass sets bits for the hash of every text and keeps the bits that were hit more than
once. The second pass looks every row up: a row with a bit that was hit once has no equal and
passes straight through; only the rest are shuffled and compared by SHA-256. A false positive of
the filter costs a shuffled row and never a wrong result.

Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal texts the
row with the largest id stays. Rows without an id lose against any id. Whole rows repeated under
one id are marked alike by ``mark_duplicates``; ``drop_duplicates`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import ascii_lower, table, written

BLOCK_BITS = 32_768
BITS_PER_ROW = 16


def _slots(digest: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The filter block of a digest and two bits in it."""
    code = F.xxhash64(digest)
    return (
        F.pmod(F.shiftright(code, 32), F.lit(blocks)).alias("block"),
        code.bitwiseAND(BLOCK_BITS - 1),
        F.shiftright(code, 15).bitwiseAND(BLOCK_BITS - 1),
    )


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1


class RepeatedFilter:
    """Bloom filter of the digests that may occur at least ``times`` times in ``keys``.

    It takes 16 bits a row up to ``max_bytes``, the bound of what is broadcast. Beyond that bound
    the filter fills up and lets more rows into the shuffle.
    """

    def __init__(self, keys: DataFrame, digest: str = "text_sha256", max_bytes: int = 64 << 20, times: int = 2):
        wanted = -(-keys.count() * BITS_PER_ROW // BLOCK_BITS)
        self.blocks = max(1, min(wanted, max_bytes * 8 // BLOCK_BITS))
        block, first, second = _slots(F.col(digest), self.blocks)
        hits = keys.select(block, F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
        repeated = hits.groupBy("block", "bit").count().filter(F.col("count") >= times)
        self.bits = written(repeated.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")), "repeated-bits")

    def split(self, rows: DataFrame, digest: str = "text_sha256") -> tuple[DataFrame, DataFrame]:
        """The rows that certainly are not in the filter, and those that may be."""
        block, first, second = _slots(F.col(digest), self.blocks)
        probed = rows.withColumn("block", block).join(F.broadcast(self.bits), "block", "left")
        suspect = F.coalesce(_is_set(F.col("bits"), first) & _is_set(F.col("bits"), second), F.lit(False))
        return probed.filter(~suspect).select(*rows.columns), probed.filter(suspect).select(*rows.columns)


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_sha256)`` of every row: the only pass that reads whole texts."""
    return written(
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(ascii_lower(F.col(text_col)), 256).alias("text_sha256")),
        "text-keys")


def _groups(suspects: DataFrame) -> DataFrame:
    """One row per repeated text: the id that stays and the number of copies."""
    return written(
        suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "text-groups")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    keys = text_keys(docs, id_col, text_col)
    unique, suspects = RepeatedFilter(keys).split(keys)
    alone = unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    marked = suspects.join(_groups(suspects), "text_sha256")
    return alone.unionByName(marked).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their own columns only, whatever those are called."""
    keys = text_keys(docs, id_col, text_col)
    repeated = RepeatedFilter(keys)
    groups = _groups(repeated.split(keys)[1])
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
        F.sha2(ascii_lower(F.col(text_col)), 256).alias("text_sha256"))
    unique, suspects = repeated.split(rows)
    winners = suspects.join(groups, "text_sha256").filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return unique.select("row.*").unionAll(winners.dropDuplicates(["text_sha256"]).select("row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return mark_duplicates(table(spark, data_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
           FROM documents),
     g AS (SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY ALL)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM d JOIN g USING (text_sha256)
"""
