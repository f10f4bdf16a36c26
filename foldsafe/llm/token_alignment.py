"""Alignment of two tokenizers over the same texts.

Both token sequences of a text are lists of byte offsets at which tokens end. The shorter list drives a
galloping search into the longer one: from where an earlier offset was found, steps double until they pass the
next one, and a binary search closes in. Offsets that occur in both lists cut the text into groups of tokens
that spell the same bytes; the ranks of two neighbouring common offsets in either list give a group's tokens.

The last tokens of a group end together, which links them. Linked tokens are both endings of one text, so one
of the two is an ending of the other: all links together have at most twice as many distinct pairs as the two
vocabularies have bytes. That bounds the table of corpus-wide counts, whatever the size of the corpus.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .byte_bpe import TextEncoder
from .frames import map_texts, table, written
from .piece_tables import Ragged, byte_stand_ins

STRIDE = 16
CHUNK_BYTES = 1 << 20
SPELLED_TOKENS = 1 << 18


def gallop(driver: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each ascending driver value the first place in ``other`` whose value is not smaller.

    All values search at once, each from the place of a value up to ``STRIDE`` before it. The last value
    of ``other`` must be no smaller than any driver value.
    """
    low = np.zeros(len(driver), np.int64)
    if len(driver) > STRIDE:
        low = np.repeat(gallop(driver[::STRIDE], other), STRIDE)[: len(driver)]
    high, step = low.copy(), 1
    behind = np.flatnonzero(other[high] < driver)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(other) - 1)
        behind, step = behind[other[high[behind]] < driver[behind]], step * 2
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        smaller = other[middle] < driver[wide]
        low[wide] = np.where(smaller, middle + 1, low[wide])
        high[wide] = np.where(smaller, high[wide], middle)
        wide = wide[low[wide] < high[wide]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both lists of the offsets that occur in both; the lists have the same last offset."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = gallop(a, b)
    found = np.flatnonzero(b[places] == a)
    return found, places[found]


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to id of a byte-level BPE in a ``tokenizers`` file, without its added special tokens.

    Ids follow the order in which the merges were learned, so they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    back = {chr(char): byte for byte, char in byte_stand_ins().items()}
    return {bytes(back.get(char, ord(char)) for char in token): number
            for token, number in content["model"]["vocab"].items() if token not in special}


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """What each piece spells: a lower block is a space, and a byte piece is its byte."""
    spelled = []
    for number in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(number)
        spelled.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode())
    return spelled


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        self.coder = TextEncoder(read_byte_vocabulary(byte_path))
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        spelled = piece_bytes(self.pieces)
        self.a, self.b = self.coder.spelling, Ragged.of(spelled)
        a, b = range(len(self.coder.replay.tokens)), range(len(spelled))
        self.written = Ragged.of([b"%d%s" % (n, mark) for numbers, marks in ((a, (b",", b"|")), (b, (b",", b";"))) for mark in marks for n in numbers])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text behind a space; none where either tokenizer does not spell just that."""
        spaced = pc.binary_join_element_wise(pa.scalar(" "), texts, "")
        plain = texts.to_pylist()
        for text, a, b in zip(plain, self.coder.encode(spaced), self.pieces.encode(plain, num_threads=1)):
            b, wanted = np.array(b, np.int64), b" " + text.encode()
            whole = text and self._spells(self.a, a, wanted) and self._spells(self.b, b, wanted)
            yield (a.astype(np.int64), b) if whole else (a[:0].astype(np.int64), b[:0])

    @staticmethod
    def _spells(table: Ragged, ids: np.ndarray, wanted: bytes) -> bool:
        return b"".join(table.take(ids[at:at + SPELLED_TOKENS]).tobytes() for at in range(0, len(ids), SPELLED_TOKENS)) == wanted

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The columns after the id in ``align_tokens``, for some texts at once."""
        coded = list(self.encode(texts))
        rows = np.arange(len(coded))
        n_a, n_b = (np.array([len(ids[side]) for ids in coded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([ids[side] for ids in coded]) for side in (0, 1))
        ends_a, ends_b = (np.cumsum(np.diff(spelled.starts)[ids]) for spelled, ids in ((self.a, a), (self.b, b)))
        last_a, last_b = common_ends(ends_a, ends_b)
        group_row = np.repeat(rows, n_a)[last_a]
        n_groups = np.bincount(group_row, minlength=len(rows))

        # A group is written as its tokens of the first kind, then those of the second, in the order of groups.
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        line = np.empty(len(a) + len(b), np.int64)
        marked_a, marked_b = a.copy(), b + 2 * len(self.a.starts) - 2
        marked_a[last_a] += len(self.a.starts) - 1
        marked_b[last_b] += len(self.b.starts) - 1
        line[np.arange(len(a)) + np.repeat(last_b - size_b + 1, size_a)] = marked_a
        line[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = marked_b
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        groups = [b"".join(self.written.take(line[at:min(at + SPELLED_TOKENS, end)]).tobytes() for at in range(start, end, SPELLED_TOKENS))[:-1].decode()
                  for start, end in zip(cuts, cuts[1:])]

        kinds_a, kinds_b = len(self.a.starts), len(self.b.starts)
        linked, times = np.unique((group_row * kinds_a + a[last_a]) * kinds_b + b[last_b], return_counts=True)
        linked, of_b = np.divmod(linked, kinds_b)
        of_row, of_a = np.divmod(linked, kinds_a)
        starts = np.append(0, np.cumsum(np.bincount(of_row, minlength=len(rows))))
        pairs = pa.StructArray.from_arrays([pa.array(of_a << 32 | of_b), pa.array(times, pa.int64())], ["link", "times"])
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups, pa.int64()), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pairs)]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(names: tuple[str, str]) -> Aligner:
    if names not in _aligners:
        gc.disable()  # millions of strings and no cycles: collections would only walk them again and again
        _aligners[names] = Aligner(*map(SparkFiles.get, names))
    return _aligners[names]


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``byte_path`` is a byte-level BPE of the ``tokenizers`` library (a), ``piece_path`` a SentencePiece model
    that puts a space before a text (b); both encode the text behind one space. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: ids of a and b, group by group. ``links`` holds each distinct pair of tokens that end a
    group, ``a << 32 | b``, and how often it does. NULL and empty texts, and texts that a tokenizer changes,
    have no tokens. Repeated rows stay, each with the same result.
    """
    for path in (byte_path, piece_path):
        docs.sparkSession.sparkContext.addFile(path)
    names = (os.path.basename(byte_path), os.path.basename(piece_path))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, links array<struct<link:long,times:long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(names)
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    chunk = batch.slice(start, end - start)
                    yield pa.RecordBatch.from_arrays([chunk.column(0), *aligner.align(chunk.column(1))],
                                                     ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return map_texts(rows, run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, total, best)``: how often a pair is linked in all texts, and whether no pair of the same b is linked more often."""
    totals = aligned.select(F.explode("links").alias("found")).groupBy("found.link").agg(F.sum("found.times").alias("total"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return totals.withColumn("best", F.col("total") == F.max("total").over(of_b))


def score_links(aligned: DataFrame) -> DataFrame:
    """The documents with ``n_links``, ``n_best`` (links that are the best of their b) and ``count_sum`` (their corpus-wide counts).

    ``aligned`` is read twice, so it should be a written table with a ``row`` number. The counts are
    broadcast: their number is bounded by the vocabularies, not by the texts.
    """
    counts = F.broadcast(written(link_counts(aligned), "link-counts"))
    kept = [name for name in aligned.columns if name != "links"]
    links = aligned.select(*kept, F.explode_outer("links").alias("found")).select(*kept, "found.*")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return links.join(counts, "link", "left").groupBy(*kept).agg(
        total(F.col("times")).alias("n_links"), total(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        total(F.col("times") * F.col("total")).alias("count_sum")).drop("row")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents aligned between a byte-level BPE and a SentencePiece vocabulary, with a digest of their groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(written(
        aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()), "alignments"))
