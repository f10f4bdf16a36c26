"""Encoding whole texts through tables of the pieces they repeat.

Texts repeat most of their words, so a worker encodes each distinct piece once and strings the ids of
a text together from arrays. The tables have a bound: beyond it, pieces met later are not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_PIECES = 250_000
# Splitting takes several times the memory of the texts, so a batch is split in parts of about this size.
PART_BYTES = 1 << 22


def byte_stand_ins() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 stays, others follow from 256."""
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    return {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in plain)}


class Ragged:
    """Arrays of different lengths in one row; ``take`` strings the chosen ones together."""

    def __init__(self, flat: np.ndarray, starts: np.ndarray):
        self.flat, self.starts = flat, starts

    @classmethod
    def of(cls, parts: list[bytes]) -> Ragged:
        return cls(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(part) for part in parts]))

    def first(self, count: int) -> Ragged:
        return Ragged(self.flat[: self.starts[count]].copy(), self.starts[: count + 1].copy())

    def take(self, chosen: np.ndarray) -> np.ndarray:
        first = self.starts[chosen]
        sizes = self.starts[chosen + 1] - first
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Numbers(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class PieceEncoder:
    """Base of encoders; a subclass says how texts fall into pieces and pieces into words, and encodes words.

    Arrow splits all texts of a batch at once and numbers their distinct pieces, so Python sees each
    piece once a batch. Texts that the plain split would get wrong are ``unusual`` and split one by one.
    """

    def __init__(self) -> None:
        self.numbers = Numbers()
        self.known = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def unusual(self, text: str) -> bool:
        raise NotImplementedError

    def split_usual(self, texts: pa.Array) -> pa.ListArray:
        raise NotImplementedError

    def split_unusual(self, text: str) -> list[str]:
        raise NotImplementedError

    def words(self, piece: str) -> list[str]:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> Ragged:
        raise NotImplementedError

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        odd = {row: self.split_unusual(text) for row, text in enumerate(texts.to_pylist()) if self.unusual(text)}
        if not odd:
            return self.split_usual(texts)
        rows = list(odd)
        usual = np.ones(len(texts), bool)
        usual[rows] = False
        place = np.empty(len(texts), np.int64)
        place[usual], place[rows] = np.arange(usual.sum()), np.arange(usual.sum(), len(texts))
        both = pa.concat_arrays([self.split_usual(texts.filter(pa.array(usual))), pa.array(list(odd.values()), pa.list_(pa.string()))])
        return both.take(pa.array(place))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; NULL counts as empty."""
        if len(self.numbers) > CACHED_PIECES:  # frequent pieces come early, so the first ones are worth keeping
            for piece in list(islice(reversed(self.numbers), len(self.numbers) - CACHED_PIECES)):
                del self.numbers[piece]
            self.known = self.known.first(CACHED_PIECES)
        texts = pc.fill_null(texts, "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // PART_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            yield from self._encode_part(texts.slice(start, end - start))
            pa.default_memory_pool().release_unused()

    def _encode_part(self, texts: pa.Array) -> Iterator[np.ndarray]:
        lists = self._pieces(texts)
        pieces = lists.flatten().dictionary_encode()
        numbers, before = self.numbers, len(self.numbers)
        distinct = pieces.dictionary.to_pylist()
        chosen = np.fromiter(map(numbers.__getitem__, distinct), np.int32, len(distinct))[pieces.indices.to_numpy()]
        self.known = self._extended(self.known, list(islice(reversed(numbers), len(numbers) - before))[::-1])
        ends = np.cumsum([0] + pc.list_value_length(lists).to_pylist()).tolist()
        del lists, pieces, distinct
        for start, end in zip(ends, ends[1:]):
            yield self.known.take(chosen[start:end])

    def _extended(self, known: Ragged, fresh: list[str]) -> Ragged:
        numbers = Numbers()
        parts = [self.words(piece) for piece in fresh]
        chosen = np.fromiter((numbers[word] for part in parts for word in part), np.int32)
        words = self.encode_words(list(numbers))
        sizes = np.append(0, np.cumsum(words.starts[chosen + 1] - words.starts[chosen]))
        ends = sizes[np.cumsum([len(part) for part in parts], dtype=np.int64)]
        return Ragged(np.concatenate([known.flat, words.take(chosen)]), np.concatenate([known.starts, known.starts[-1] + ends]))
