"""Licence scan: canonical digests of texts and their lines, looked up among known licences.

Texts are brought to a canonical form as licence-matching guidelines advise: lower case, copyright
lines dropped, punctuation and white space reduced to single spaces, equivalent spellings unified.
The whole text, and every line as a text of its own, is then hashed and joined with the digests of
known licence texts and notices. Nothing is matched in part: a changed word is another text.
"""

from __future__ import annotations

import json
import pkgutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import table

# Spellings that licence-matching guidelines treat as equal: as found, as kept.
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("acknowledgement", "acknowledgment"), ("organisation", "organization"),
    ("favour", "favor"), ("fulfil", "fulfill"), ("sublicence", "sublicense"), ("noncommercial", "non commercial"),
    ("copyright holder", "copyright owner"), ("the", ""),
]
# Licences: identifier and the names that notices give them.
NAMES = [
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"]),
    ("MIT", ["MIT License"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "New BSD License", "Modified BSD License"]),
    ("ISC", ["ISC License"]),
    ("Zlib", ["zlib License"]),
    ("MPL-2.0", ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"]),
    ("GPL-2.0", ["GNU General Public License, Version 2", "GNU General Public License, Version 2.0", "GPL v2"]),
    ("GPL-3.0", ["GNU General Public License, Version 3", "GNU General Public License, Version 3.0", "GPL v3"]),
    ("LGPL-2.1", ["GNU Lesser General Public License, Version 2.1"]),
    ("LGPL-3.0", ["GNU Lesser General Public License, Version 3", "GNU Lesser General Public License, Version 3.0"]),
    ("AGPL-3.0", ["GNU Affero General Public License, Version 3", "GNU Affero General Public License, Version 3.0"]),
    ("CC0-1.0", ["CC0 1.0", "Creative Commons Zero 1.0"]),
    *[(f"CC-{kind}-{version}", [f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {name} {version} International License"])
      for kind, name in [
          ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
      for version in ("3.0", "4.0")],
]
# Sentences that put a work under a licence.
NOTICES = [
    "Licensed under {}", "Licensed under the terms of the {}", "Released under {}", "Distributed under {}", "Available under {}",
    "This work is licensed under {}", "This work is licensed under a {}", "This software is released under {}",
    "This project is licensed under {}", "SPDX-License-Identifier: {}",
]
MIT_TEXT = """MIT License

Copyright (c) <year> <owner>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """ISC License

Copyright (c) <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def canonical(text: Column) -> Column:
    """Canonical form; line breaks stay, everything else between words is one space."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\n]*(copyright|\(c\)|©)[^\n]*\d{4}[^\n]*$|^[^\p{L}\n]*copyright[ \t]*\(c\)[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for found, kept in SPELLINGS:
        text = F.regexp_replace(text, rf"\b{found}\b", kept)
    return F.regexp_replace(F.regexp_replace(text, " {2,}", " "), r"(?m)^ | $", "")


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def full_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of whole licences; one licence can have several texts in use, such as with and without a title."""
    lines = pkgutil.get_data(__package__, "license_texts.jsonl").decode("utf-8").split("\n")
    return [(row["license"], row["text"]) for row in map(json.loads, filter(None, lines))]


def known_licences(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``(digest, license)`` of the given texts, by default full texts and one-sentence notices."""
    rows = list(texts.items()) if texts is not None else [("MIT", MIT_TEXT), ("ISC", ISC_TEXT), *full_texts()] + [
        (name, notice.format(said)) for name, names in NAMES for said in [name, *names] for notice in NOTICES]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.select(F.xxhash64(_one_line(canonical(F.col("text")))).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, licenses`` (sorted) and ``whole_text``: is the text a licence.

    Documents without a match, NULL and empty texts included, have an empty list. Rows that share an
    id are reported together. ``known`` is broadcast: it is the caller's list of licences.
    """
    text = canonical(F.col(text_col))
    units = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.xxhash64(_one_line(F.col("text"))).alias("digest"))),
        F.transform(F.filter(F.split("text", "\n"), lambda line: line != ""),
                    lambda line: F.struct(F.lit(False).alias("whole"), F.xxhash64(line).alias("digest"))),
    )).alias("unit")).select("doc_id", "unit.*")
    return units.join(F.broadcast(known), "digest", "left").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.coalesce(F.max(F.when(F.col("license").isNotNull(), F.col("whole"))), F.lit(False)).alias("whole_text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states or is."""
    return scan_licences(table(spark, data_dir, "documents"), known_licences(spark))
