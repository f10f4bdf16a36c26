"""Near-duplicates by SimHash, found by ball hashing that meets in the middle.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most half of them in one of
their two 32-bit halves. Every fingerprint therefore emits, for each half, all variants within half
of that radius: if two halves are close, both emit the value that lies between them. The shuffle
goes by variant, pairs that meet there are deduplicated, and the whole fingerprints are verified.
With the whole fingerprint as one ball the same search takes 2,081 variants a fingerprint at four
bits; by halves it takes 66, and it finds every link as well.

Equal fingerprints are merged before the search, so copies cost nothing. A variant that very many
different fingerprints share is split into blocks that are compared two by two in separate tasks,
and only links that connect something leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .exact_dedup import RepeatedFilter
from .frames import connected_components, map_texts, table, written

SEED = 42
HALF_BITS = 32
BLOCK_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over the word shingles of a text, lower-cased in A-Z; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    width = min(shingle_words, len(words))
    starts = np.append(0, spaces + 1)[: len(words) - width + 1].tolist()
    ends = np.append(spaces, len(line))[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 100_000):
        codes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at:at + 100_000], ends[at:at + 100_000])], "<u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, code)``: the fingerprint of every whole text as a signed long, and a hash that tells texts apart."""
    ids = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.int64())], ["doc_id", "text_hash", "code"])

    return map_texts(ids, run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, text_hash long, code long")


def _spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints that close pairs connect, without the redundant pairs."""
    bits = codes.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
    left, links = np.ones(len(codes), bool), []
    for start in range(len(codes)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        for node in reached:
            for other in np.flatnonzero(near[node] & left).tolist():
                left[other] = False
                links.append((int(codes[node]), int(codes[other])))
                reached.append(other)
    return links


def close_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``code`` within ``max_bits`` bits.

    Every variant moves once. A fingerprint emits each of its variants once, 66 at four bits, so even
    a variant that all fingerprints share is one in 66 of the rows. Only shared variants move on, split
    into blocks, to be compared.
    """
    radius = (max_bits // 2 + 1) // 2
    flips = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(HALF_BITS), n)]
    low = F.col("code").bitwiseAND((1 << HALF_BITS) - 1)
    high = F.shiftrightunsigned("code", HALF_BITS)
    masks = F.array(*[F.lit(x).cast("long") for x in flips])
    balls = F.concat(
        F.transform(masks, lambda mask: high.bitwiseXOR(mask)),
        F.transform(masks, lambda mask: low.bitwiseXOR(mask).bitwiseOR(F.lit(1 << HALF_BITS))))
    variants = codes.select("code", F.explode(balls).alias("variant"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("variant"))
    shared = variants.withColumn("sharing", sharing).filter("sharing > 1").withColumn(
        "blocks", F.ceil(F.col("sharing") / BLOCK_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    members = shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "code", "variant", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    meetings = members.repartition("variant", "i", "j").groupBy("variant", "i", "j").agg(
        F.collect_list("code").alias("codes")).filter(F.size("codes") > 1).select("codes")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {link for codes in batch.column(0)
                     for link in _spanning_links(codes.values.to_numpy(zero_copy_only=False), max_bits)}
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return meetings.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the component
    is named by its smallest id. Texts without words, NULL included, have fingerprint zero and are
    linked like any other. Repeated rows stay, each with the same result; a component whose ids
    are all NULL has no name.
    """
    return _named_components(docs, shingle_words, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def _named_components(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    coded = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = written(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(close_links(classes.select("code"), max_bits))
    linked = classes.join(roots, classes["code"] == roots["node"])
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(linked.join(names, "root").select("code", "component_id"), "components")
    by_class = written(
        classes.join(named, "code", "left").select("code", F.coalesce("component_id", "first_id").alias("component_id")),
        "component-classes")
    return coded.join(by_class, "code")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id, with its own columns.

    Rows without an id cannot be told apart by it, so all of them stay. A filter of the ids that go lets
    nearly all other documents pass where they are; only rows that it may name move with their texts.
    Different texts under one id are judged each by its own fingerprint.
    """
    losers = written(
        _named_components(docs, shingle_words, max_bits, id_col, text_col).filter(F.col("doc_id") != F.col("component_id")).select(
            F.col("doc_id").alias("loser"), F.col("text_hash").alias("loser_hash")), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    clear, suspects = RepeatedFilter(losers, "loser", times=1).split(rows, "doc_id")
    left = suspects.join(losers, (F.col("doc_id") == F.col("loser")) & (F.xxhash64("text") == F.col("loser_hash")), "left_anti")
    return clear.select("row.*").unionAll(left.select("row.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: shingles of four words, four bits."""
    return near_duplicates(table(spark, data_dir, "documents"))
