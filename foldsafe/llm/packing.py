"""Packing of tokenised documents into sequences of fixed length by a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence; full pieces are sequences of their own. The
rest falls into blocks of a few thousand pieces. Several islands search each block: crossover puts
whole well-filled sequences of one parent into another, removes the sequences that hold duplicates,
and places the displaced pieces by best fit. Between epochs the best solution of each island moves to
the next. Islands are rows of a table, so Spark spreads them, and an epoch is written before the next.
Each block may end with one sequence that is hardly filled, so these are packed again across blocks.
"""

from __future__ import annotations

import gc
import os
import re
import sys
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .frames import map_texts, table, written
from .piece_tables import PieceEncoder, Ragged, byte_stand_ins

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 8


class WordEncoder(PieceEncoder):
    """A ``tokenizers`` word-level-split BPE, called once for every distinct word.

    The tokenizer drops white space and never joins across it, so a text is the sequence of its
    words. Words in characters below U+0250 need no normalisation but lower case and go straight to
    the tokenizer's model; any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.unusual = re.compile("[\x1c-\x1f\u0130\u0250-\U0010ffff]").search
        self.stand_ins = byte_stand_ins()

    def split_usual(self, texts: pa.Array) -> pa.ListArray:
        return pc.utf8_split_whitespace(pc.utf8_lower(texts))

    def split_unusual(self, text: str) -> list[str]:
        return re.split("[^\\S\x1c-\x1f]+", text)

    def words(self, piece: str) -> list[str]:
        return [piece] if self.unusual(piece) else self.split(piece.lower())

    def encode_words(self, words: list[str]) -> Ragged:
        usual = [word for word in words if not self.unusual(word)]
        space = chr(self.stand_ins[ord(" ")])
        spelled = " ".join(usual).encode().decode("latin-1").translate(self.stand_ins).split(space)
        known = {word: [token.id for token in self.model.tokenize(text)] for word, text in zip(usual, spelled)}
        ids = [known[word] if word in known else self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        return Ragged(np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum([0] + [len(part) for part in ids]))


_encoders: dict[str, WordEncoder] = {}


def _encoder(name: str) -> WordEncoder:
    if name not in _encoders:
        gc.disable()  # millions of strings and no cycles: collections would only walk them again and again
        _encoders[name] = WordEncoder(SparkFiles.get(name))
    return _encoders[name]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of each document's pieces; ``with_ids`` adds ``ids``.

    A document is its text's ids and one end id; NULL counts as empty. Only longer documents are
    cut, into pieces of ``capacity``; the last piece may be shorter.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    added = T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)
    schema = T.StructType([rows.schema["doc_id"], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(name)
        for batch in batches:
            owner, piece, start, length, check, kept = [], [], [], [], [], []
            for number, ids in enumerate(coder.encode(batch.column(1))):
                ids = np.append(ids, END_ID).astype("<u4")
                for at in range(0, len(ids), capacity):
                    part = ids[at:at + capacity]
                    owner.append(number)
                    piece.append(at // capacity)
                    start.append(at)
                    length.append(len(part))
                    check.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(check, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, schema.names)

    return map_texts(rows, run, schema)


Bins = list[tuple[int, list[int]]]  # a solution: for each sequence its load and its pieces


def _best_fit(sizes: list[int], bins: Bins, displaced: list[int], capacity: int) -> Bins:
    """Place displaced pieces, largest first, each in the fullest sequence that still takes it."""
    done = [packed for packed in bins if packed[0] == capacity]
    free = sorted((capacity - load, number) for number, (load, _) in enumerate(bins) if load < capacity)
    members = {number: list(bins[number][1]) for _, number in free}
    new = count(len(bins))
    for item in sorted(displaced, key=sizes.__getitem__, reverse=True):
        at = bisect_left(free, (sizes[item],))
        room, number = free.pop(at) if at < len(free) else (capacity, next(new))
        members.setdefault(number, []).append(item)
        if room > sizes[item]:
            insort(free, (room - sizes[item], number))
        else:
            done.append((capacity, members.pop(number)))
    return done + [(capacity - room, members[number]) for room, number in free]


def _score(bins: Bins) -> tuple[int, int]:
    """Fewer sequences are better, then fuller ones."""
    return len(bins), -sum(load * load for load, _ in bins)


def _cross(sizes: list[int], receiver: Bins, giver: Bins, capacity: int, random: np.random.Generator) -> Bins:
    """Whole well-filled sequences of the giver go into the receiver; what they displace is placed anew."""
    full = sorted(giver, key=lambda packed: -packed[0])[: max(1, int(len(giver) * random.uniform(0.3, 0.9)))]
    chosen = [packed for packed, drawn in zip(full, random.random(len(full)) < 0.8) if drawn]
    injected = {item for _, items in chosen for item in items}
    displaced = []
    for load, items in receiver:
        if injected.isdisjoint(items):
            chosen.append((load, items))
        else:
            displaced += [item for item in items if item not in injected]
    return _best_fit(sizes, chosen, displaced, capacity)


def evolve(sizes: list[int], population: list[Bins], capacity: int, seed: int) -> list[Bins]:
    """One epoch of an island, best solution first; it ends early at the smallest possible number."""
    random = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    population = population or [_best_fit(sizes, [], list(range(len(sizes))), capacity)]
    while len(population) < POPULATION and len(population[0]) > least:  # best fit of a random part first, then of the rest
        first = random.random(len(sizes)) < 0.5
        half = _best_fit(sizes, [], np.flatnonzero(first).tolist(), capacity)
        population.append(_best_fit(sizes, half, np.flatnonzero(~first).tolist(), capacity))
    population.sort(key=_score)
    for _ in range(CHILDREN):
        if len(population[0]) <= least:
            break
        receiver, giver = random.choice(len(population), 2, replace=False)
        population.append(_cross(sizes, population[receiver], population[giver], capacity, random))
        population = sorted(population, key=_score)[:POPULATION]
    return population


def _solved_blocks(blocks: DataFrame, capacity: int, number_of_blocks: int) -> DataFrame:
    """``(block, bins)``: each block's best solution, its least filled sequence last.

    A block that reached the smallest possible number of sequences takes no part in later epochs.
    """
    islands = blocks.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("items.length").alias("sizes"),
        F.array().cast("array<array<array<int>>>").alias("population"))
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    finished = []
    for epoch in range(EPOCHS):
        if epoch:  # the best solution of each island moves to the next one and replaces its worst
            elites = islands.select(
                "block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.slice("population", 1, 1).alias("elite"))
            islands = islands.join(elites, ["block", "island"]).select(
                "block", "island", "sizes", F.concat("elite", F.slice("population", 1, POPULATION - 1)).alias("population"))
        islands = written(
            islands.repartition(number_of_blocks * ISLANDS, "block", "island").mapInArrow(_epoch(capacity, epoch), islands.schema), "islands")
        solved = islands.filter(F.size(F.col("population")[0]) * capacity < tokens + capacity).select("block").distinct()
        finished.append(islands if epoch == EPOCHS - 1 else islands.join(solved, "block", "left_semi"))
        islands = islands.join(solved, "block", "left_anti")
        if islands.isEmpty():
            break
    return reduce(DataFrame.unionAll, finished).groupBy("block").agg(F.min(F.struct(
        F.size(F.col("population")[0]).alias("sequences"), "island", F.col("population")[0].alias("bins"))).alias("best")).select(
        "block", "best.bins")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, gapless from 0 within a sequence of at most ``capacity``.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns pass through. It is read
    several times, so it should be a written table. Repeated rows are separate pieces. The least
    filled sequences of all blocks are taken apart and packed again together, until one block is left.
    """
    placed = [pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    short, number_of_blocks = pieces.filter(F.col("length") < capacity), 0
    before = lambda items, i: F.aggregate(
        F.slice(items, 1, i), F.lit(0).cast("long"), lambda total, other: total + F.element_at("items", other + 1)["length"])
    while number_of_blocks != 1:
        # A block leaves fewer pieces than a sequence has tokens, so half the blocks always take what is left.
        most = -(-number_of_blocks // 2) or sys.maxsize
        number_of_blocks = max(1, min(most, round(short.count() / BLOCK_PIECES)))
        blocks = written(
            short.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(number_of_blocks)).alias("block"), F.struct("*").alias("item"))
            .groupBy("block").agg(F.collect_list("item").alias("items")), "packing-blocks")
        solutions = written(_solved_blocks(blocks, capacity, number_of_blocks), "packing-solutions").join(blocks, "block")
        kept = F.col("bins") if number_of_blocks == 1 else F.slice("bins", F.lit(1), F.size("bins") - 1)
        first_id = F.shiftleft(F.lit(len(placed)).cast("long"), 56) + F.shiftleft("block", 24)
        places = F.flatten(F.transform(kept, lambda items, number: F.transform(items, lambda item, i: F.struct(
            F.element_at("items", item + 1).alias("item"), (first_id + number).alias("sequence_id"), before(items, i).alias("offset")))))
        placed.append(solutions.select(places.alias("places")).select(F.explode("places").alias("placed")).select(
            "placed.item.*", "placed.sequence_id", "placed.offset"))
        if number_of_blocks > 1:
            least_filled = F.transform(F.element_at("bins", -1), lambda item: F.element_at("items", item + 1))
            short = written(solutions.select(F.explode(least_filled).alias("item")).select("item.*"), "packing-leftovers")
    return reduce(DataFrame.unionByName, placed)


def _epoch(capacity: int, epoch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Evolve every island of a partition; its random numbers follow from block, island and epoch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = row["sizes"]
                old = [[(sum(sizes[i] for i in items), items) for items in bins] for bins in row["population"]]
                new = evolve(sizes, old, capacity, seed=(row["block"] * ISLANDS + row["island"]) * EPOCHS + epoch)
                row["population"] = [[items for _, items in sorted(bins, key=lambda packed: -packed[0])] for bins in new]
                yield pa.RecordBatch.from_pylist([row], batch.schema)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and pack documents: a row per piece, with its place in a training sequence.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(token_pieces(docs, path, capacity, with_ids, id_col, text_col), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
