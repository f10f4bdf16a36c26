"""Byte-level BPE by replaying the merges over all words of a block of texts at once.

The distinct words of a block are laid out as one row of byte symbols. An inverted index leads from
a merge's rank to the positions of its pair; ranks are taken in ascending order, and a merge looks
again only at the pairs beside the places it touched. Each distinct word is encoded once, however
often the texts repeat it.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import map_texts, table
from .piece_tables import PieceEncoder, Ragged

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)


class MergeReplay:
    """Encodes words with the ranks of a byte-level vocabulary (token bytes to rank).

    A pair may merge when its joined bytes are a token; the token's rank is the merge's rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()] + [NO_RANK], np.int32)
        self.keys = np.append(self.keys, np.int64(2**62))
        self.repeats = np.array([any(t.endswith(t[:n]) for n in range(1, len(t))) for t in self.tokens])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols; a negative symbol is the end of a word."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.searchsorted(self.keys, np.maximum(key, 0))
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each word's ids start, with the end as last entry."""
        line = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ends = np.cumsum([0] + [len(word) + 1 for word in words])
        symbols = self.bytes[line]
        symbols[ends] = -1
        after, before = np.arange(1, len(line) + 1), np.arange(-1, len(line) - 1)
        pair = np.append(self._rank(symbols[:-1], symbols[1:]), NO_RANK)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def post(positions: np.ndarray, ranks: np.ndarray) -> None:
            merging = ranks != NO_RANK
            positions, ranks = positions[merging], ranks[merging]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist(), len(ranks)] if len(ranks) else [0]
            for start, end in zip(starts, starts[1:]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(positions[start:end])

        post(np.arange(len(line)), pair)
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[pair[at] == rank]
            if self.repeats[rank] and len(at) > 1:
                at = self._apart(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            behind = after[gone]
            symbols[at], symbols[gone], pair[gone] = rank, -2, NO_RANK
            after[at], before[behind] = behind, at
            front = before[at]
            touched = np.concatenate([front, at])
            fresh = self._rank(symbols[touched], symbols[after[touched]])
            pair[touched] = fresh
            post(touched, fresh)
        kept = symbols >= 0
        return symbols[kept], np.concatenate([[0], np.cumsum(kept)[ends[1:]]])

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Without the positions whose left symbol is used up by the merge just before."""
        if not np.isin(after[at], at).any():
            return at
        used, kept = set(), []
        for position in at.tolist():
            if position not in used:
                kept.append(position)
                used.add(int(after[position]))
        return np.array(kept)


class TextEncoder(PieceEncoder):
    """Whole texts to ids: splits a text into pieces and replays merges for the new ones."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.replay = MergeReplay(ranks)
        self.words = regex.compile(SPLIT_PATTERN).findall
        self.long_space = re.compile(r"\s\s(?:\s|\Z)").search
        self.spelling = Ragged.of(self.replay.tokens)
        self.decimals = Ragged.of([b"%d " % rank for rank in range(len(self.replay.tokens))])

    def unusual(self, text: str) -> bool:
        return "\0" in text or self.long_space(text) is not None

    def split_usual(self, texts: pa.Array) -> pa.ListArray:
        """Cut before every space and line break. The split pattern never reaches across such a place
        unless it lies in a run of white space that the pattern takes as one."""
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        return pc.split_pattern(marked, "\0")

    def split_unusual(self, text: str) -> list[str]:
        return self.words(text)

    def encode_words(self, words: list[str]) -> Ragged:
        return Ragged(*self.replay.encode([word.encode("utf-8", "surrogatepass") for word in words]))

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by single spaces."""
        return self.decimals.take(ids).tobytes()[:-1]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.spelling.take(ids).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[str, TextEncoder] = {}


def _encoder(name: str) -> TextEncoder:
    """One encoder for each Python worker, with the words it has met."""
    if name not in _encoders:
        gc.disable()  # millions of strings and no cycles: collections would only walk them again and again
        _encoders[name] = TextEncoder(read_ranks(SparkFiles.get(name)))
    return _encoders[name]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the ids of every whole text.

    ``ranks_path`` is a rank file that the driver can read; Spark ships it to the executors. NULL and
    empty texts have no ids. Texts are encoded as ordinary text, without special tokens.
    """
    return _coded(docs, ranks_path, id_col, text_col, "ids array<int>", lambda coder, ids: [pa.array(ids, pa.list_(pa.int32()))])


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return counts and digests of both."""

    def digests(coder: TextEncoder, ids: list[np.ndarray]) -> list[pa.Array]:
        return [
            pa.array([len(line) for line in ids], pa.int64()),
            pa.array([hashlib.sha256(coder.decimal(line)).hexdigest() for line in ids], pa.string()),
            pa.array([hashlib.sha256(coder.decode(line)).hexdigest() for line in ids], pa.string())]

    return _coded(docs, ranks_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _coded(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, added: str,
           result: Callable[[TextEncoder, list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    schema = T.StructType([docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"], *T.StructType.fromDDL(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(name)
        for batch in batches:
            ids = list(coder.encode(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *result(coder, ids)], schema.names)

    return map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded with ``byte_bpe_50k.tiktoken`` and decoded again.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(table(spark, data_dir, "documents"), ranks)
