"""Language identification of mixed-language text: scripts, word scores and a Viterbi path.

A model holds, for every learned language, log-probabilities of hashed letter trigrams and the
scripts its texts use. Each word's script narrows the languages it may have; its trigrams score
those. The best path through the words, with a penalty for every change of language, cuts the
text into spans, and the language with the most letters names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import map_texts, table

TRIGRAMS = 1 << 16
UNKNOWN = "und"
CHUNK_CHARS = 1_000_000
# Unicode ranges of scripts: name, first and last code point.
SCRIPTS = [
    ("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F),
    ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x77F), ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF),
    ("tamil", 0xB80, 0xBFF), ("telugu", 0xC00, 0xC7F), ("thai", 0xE00, 0xE7F), ("georgian", 0x10A0, 0x10FF),
    ("hangul_jamo", 0x1100, 0x11FF), ("latin_extended", 0x1E00, 0x1EFF), ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
]


@lru_cache(maxsize=1)
def _letter_scripts() -> np.ndarray:
    """For every code point of the first three planes: 0 if not a letter, else 1 + its script."""
    scripts = np.zeros(0x30000, np.uint8)
    letters = np.fromiter((chr(c).isalpha() for c in range(len(scripts))), bool, len(scripts))
    scripts[letters] = len(SCRIPTS) + 1
    for number, (_, first, last) in enumerate(SCRIPTS):
        scripts[first:last + 1][letters[first:last + 1]] = number + 1
    return scripts


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all letters of the texts, in order: position in the joined texts, script, trigram number."""
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = _letter_scripts()[np.minimum(codes, 0x2FFFF)]
    padded = np.concatenate([np.zeros(2, np.uint32), np.where(scripts > 0, codes, 0).astype(np.uint32)])
    before = padded[1:-1]
    hashed = (padded[2:] * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77)) ^ (
        np.where(before > 0, padded[:-2], 0).astype(np.uint32) * np.uint32(0xC2B2AE3D))
    at = np.flatnonzero(scripts)
    return at, scripts[at], (hashed[at] ^ (hashed[at] >> np.uint32(15))) & np.uint32(TRIGRAMS - 1)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Lower-cased texts in runs of about a million characters; a longer text is a run of its own."""
    first, size, run = 0, 0, []
    for number, text in enumerate(texts):
        run.append((text or "").lower())
        size += len(run[-1])
        if size >= CHUNK_CHARS:
            yield first, run
            first, size, run = number + 1, 0, []
    if run:
        yield first, run


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # trigrams x languages, log-probabilities
    allowed: np.ndarray  # scripts x languages: may a word in this script have this language
    switch_penalty: float = 20.0

    def spans(self, texts: list[str | None]) -> Iterator[list[tuple[str, int, int, int]]]:
        """For each text its spans ``(language, start, end, letters)``, none if it has no letter."""
        for _, run in _chunks(texts):
            yield from self._spans(run) if self.languages else ([] for _ in run)

    def _spans(self, texts: list[str]) -> Iterator[list[tuple[str, int, int, int]]]:
        at, scripts, trigrams = _trigrams(texts)
        starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        if not len(at):
            yield from ([] for _ in texts)
            return
        opens = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        scores = np.stack([np.add.reduceat(column[trigrams], opens, dtype=np.float64) for column in self.weights.T], 1)
        scores[~self.allowed[scripts[opens]]] -= 1000.0
        letters = np.diff(opens, append=len(at))
        word_at = at[opens]
        bounds = np.searchsorted(word_at, starts)
        single, best = self._single_language(scores, bounds)
        for number in range(len(texts)):
            first, last = bounds[number], bounds[number + 1]
            if first == last:
                yield []
            elif single[number]:
                yield [(self.languages[best[number]], 0, len(texts[number]), int(letters[first:last].sum()))]
            else:
                path = np.array(self._viterbi(scores[first:last].tolist()))
                cuts = np.flatnonzero(np.diff(path, prepend=-1))
                begin = word_at[first + cuts] - starts[number]
                begin[0] = 0
                counts = np.add.reduceat(letters[first:last], cuts)
                ends = np.append(begin[1:], len(texts[number]))
                yield [(self.languages[path[c]], int(b), int(e), int(n)) for c, b, e, n in zip(cuts, begin, ends, counts)]

    def _single_language(self, scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which texts certainly have a one-language path, and that language.

        A detour through other languages pays at least one penalty for each of its pieces. If no
        run of words gains a penalty's worth in any other language, no detour can win.
        """
        texts = len(bounds) - 1
        best, gain = np.zeros(texts, int), np.zeros(texts)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            return gain < self.switch_penalty, best
        best[full] = np.add.reduceat(scores, bounds[full], axis=0).argmax(1)
        words = np.diff(bounds)[full]
        over = scores - np.take_along_axis(scores, np.repeat(best[full], words)[:, None], 1)
        apart = np.repeat(np.arange(len(full)) * (np.abs(over).sum(0).max() + 1.0), words)
        for column in over.T:
            total = np.cumsum(column)
            lowest = np.minimum.accumulate(total - column - apart)
            gain[full] = np.maximum(gain[full], np.maximum.reduceat(total - apart - lowest, bounds[full]))
        return gain < self.switch_penalty, best

    def _viterbi(self, scores: list[list[float]]) -> list[int]:
        totals, steps = [0.0] * len(self.languages), []
        for row in scores:
            top = max(totals)
            leader, bar = totals.index(top), top - self.switch_penalty
            steps.append([leader if total < bar else k for k, total in enumerate(totals)])
            totals = [(bar if total < bar else total) + score for total, score in zip(totals, row)]
        path = [totals.index(max(totals))]
        for step in reversed(steps[1:]):
            path.append(step[path[-1]])
        return path[::-1]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 50_000,
          switch_penalty: float = 20.0) -> LanguageModel:
    """Learn a model from rows with a language.

    ``max_rows`` bounds the labelled rows that the fit reads: beyond it a hash of the text picks
    about that many, whatever the order of the table. NULL texts and languages are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter(
        "text is not null and lang is not null")
    share = min(1.0, max_rows / max(1, labelled.count()))
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = np.array(batch.column(0).to_pylist(), object)
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                seen = totals.setdefault(lang, np.zeros(TRIGRAMS + 256, np.int64))
                for _, run in _chunks(texts[langs == lang].tolist()):
                    _, scripts, trigrams = _trigrams(run)
                    seen += np.bincount(np.concatenate([trigrams, scripts.astype(np.uint32) + TRIGRAMS]), minlength=len(seen))
        for lang, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(seen[used])], ["lang", "feature", "n"])

    counted = map_texts(rows, count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table_of = np.zeros((TRIGRAMS + 256, len(languages)))
    table_of[counted["feature"].to_numpy(int), np.searchsorted(languages, counted["lang"].to_numpy(str)) if languages else []] = counted["n"]
    trigrams, scripts = table_of[:TRIGRAMS] + 0.5, table_of[TRIGRAMS:]
    allowed = scripts > 0.001 * scripts.sum(0)
    allowed[~allowed.any(1)] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32), allowed, switch_penalty)


def label_spans(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: str = "*") -> DataFrame:
    """The kept input columns in the struct ``row``, with ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the share of letters in spans of the predicted language. NULL texts and texts
    without a letter are ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            names, scores, spans = [], [], []
            for found in shared.value.spans(batch.column(1).to_pylist()):
                letters: dict[str, int] = {}
                for lang, _, _, n in found:
                    letters[lang] = letters.get(lang, 0) + n
                name = max(letters, key=letters.get, default=UNKNOWN)
                names.append(name)
                scores.append(letters[name] / sum(letters.values()) if letters else 0.0)
                spans.append([{"lang": lang, "start": start, "end": end} for lang, start, end, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                ["row", "lang_pred", "score", "spans"])

    rows = docs.select(F.struct(keep).alias("row"), F.col(text_col).alias("text"))
    added = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>")
    return map_texts(rows, label, T.StructType([rows.schema["row"], *added]))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a hash of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = train(docs.filter(~held_out()))
    return label_spans(docs, model, keep="doc_id").select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "spans")
