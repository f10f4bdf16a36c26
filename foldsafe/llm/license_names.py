"""Licences that documents and packaged files state or hold, for a check before a release.

A licence is found by its whole text, its whole name or its tag. Texts and names are compared as
sequences of words, so case, punctuation, comment marks and line breaks don't matter. One automaton
holds the words of all known texts and names; each file is read once, however many licences are known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import map_texts, table

TAG = "spdx-license-identifier:"
FOUND_AS = ["text", "name", "tag"]  # the strongest evidence first
# Common licences that are looked for by name, without a text: identifier and name.
NAMED_ONLY = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("MIT", "MIT License"),
    ("GPL-3.0", "GNU General Public License, version 3"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
]
MAX_KNOWN_BYTES = 64 << 20

PACKAGE_LICENCES_SQL = r"""
WITH files AS (
    SELECT 'documents' AS origin, doc_id AS file_id, text FROM documents
    UNION ALL SELECT 'package_files', file_id, content FROM package_files
), known AS (
    SELECT short_id, name, text FROM license_texts
    UNION ALL VALUES ('Apache-2.0', 'Apache License, Version 2.0', ''), ('MIT', 'MIT License', ''),
        ('GPL-3.0', 'GNU General Public License, version 3', ''), ('CC-BY-NC-4.0', 'CC BY-NC 4.0', '')
), said AS (
    SELECT *, ' ' || regexp_replace(lower(text), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ' AS words FROM files WHERE text IS NOT NULL
), sought AS (
    SELECT short_id, ' ' || trim(regexp_replace(lower(text), '[^\p{L}\p{Nd}]+', ' ', 'g')) || ' ' AS whole,
        ' ' || trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) || ' ' AS title,
        '(?i)spdx-license-identifier:(?:[^\n]*(?:[ \t\r\f\v()]|spdx-license-identifier:))?' || regexp_escape(short_id) || '(?:[\s()]|$)' AS tag
    FROM known
), found AS (
    SELECT origin, file_id, short_id AS license, CASE
        WHEN whole <> '  ' AND contains(words, whole) THEN 'text'
        WHEN title <> '  ' AND contains(words, title) THEN 'name'
        WHEN contains(lower(text), 'spdx-license-identifier:') AND regexp_matches(text, tag) THEN 'tag' END AS found_as
    FROM said, sought
)
SELECT * FROM found WHERE found_as IS NOT NULL
"""


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, with one space between them and at least one at either end."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "), F.lit(" "))


def known_licences(texts: DataFrame) -> DataFrame:
    """``(license, found_as, sought)``: what to look for. ``texts`` has ``short_id, name, text``; identifiers hold no white space."""
    named = texts.sparkSession.createDataFrame(NAMED_ONLY, "short_id string, name string").withColumn("text", F.lit(None).cast("string"))
    forms = {"text": words(F.col("text")), "name": words(F.col("name")), "tag": F.lower("short_id")}
    known = texts.select("short_id", "name", "text").unionByName(named)
    return known.select(F.col("short_id").alias("license"), F.explode(F.array(*[
        F.struct(F.lit(how).alias("found_as"), F.trim(form).alias("sought")) for how, form in forms.items()
    ])).alias("form")).select("license", "form.*").filter("license IS NOT NULL AND sought <> ''")


def find_licences(files: DataFrame, known: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``file_id, license, found_as``: one row per row of ``files`` and licence found in it, by the strongest evidence.

    Files with a NULL or empty text, or without a licence, give no row. Every task gets all of ``known``,
    so a list of over 64 MB is refused.
    """
    size = known.agg(F.sum(F.octet_length("sought"))).first()[0] or 0
    if size > MAX_KNOWN_BYTES:
        raise ValueError(f"the known licences take {size} bytes; at most {MAX_KNOWN_BYTES} can be looked for at once")
    phrases, tags = defaultdict(set), defaultdict(set)
    for row in known.collect():
        if row.found_as == "tag":
            tags[row.sought].add(row.license)
        else:
            phrases[f" {row.sought} "].add((row.license, FOUND_AS.index(row.found_as)))

    text = F.col(text_col)
    tagged = F.regexp_extract_all(F.lower(text), F.lit(rf"{TAG}([^\n]*)"), F.lit(1))
    rows = files.filter(text != "").select(F.col(id_col).cast("long").alias("file_id"), words(text).alias("words"), tagged.alias("tagged"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for phrase, licences in phrases.items():
            finder.add_word(phrase, tuple(licences))
        if phrases:
            finder.make_automaton()
        for batch in batches:
            found = []
            for file_id, said, lines in zip(*(column for column in batch.columns)):
                best = {}
                for line in lines.as_py():
                    for token in line.replace(TAG, " ").replace("(", " ").replace(")", " ").split():
                        best.update(dict.fromkeys(tags.get(token, ()), 2))
                for _, licences in finder.iter(said.as_py()) if phrases else ():
                    for name, how in licences:
                        best[name] = min(how, best.get(name, how))
                found += [(file_id.as_py(), name, FOUND_AS[how]) for name, how in best.items()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("file_id", "license", "found_as"), row)) for row in found],
                pa.schema([("file_id", pa.int64()), ("license", pa.string()), ("found_as", pa.string())]))

    return map_texts(rows, run, "file_id long, license string, found_as string")


def package_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document and each packaged file states or holds."""
    known = known_licences(table(spark, data_dir, "license_texts"))
    found = [find_licences(table(spark, data_dir, origin), known, *columns).select(F.lit(origin).alias("origin"), "*")
             for origin, columns in [("documents", ("doc_id", "text")), ("package_files", ("file_id", "content"))]]
    return found[0].unionByName(found[1])
