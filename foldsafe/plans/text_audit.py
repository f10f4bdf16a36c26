"""Credential scan of free text: report where secret-looking lines are, never what they hold.

Texts are split into lines with built-in regular expressions and both patterns run inside the
JVM, so a document of any length is scanned whole in one pass with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

LINE_BREAK = r"\r\n|\r|\n"
# White space as Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]*"
# A service token: the prefix KGAT_ and one or more ASCII letters or digits (case-sensitive).
TOKEN_PATTERN = r"KGAT_[A-Za-z0-9]+"
# An assignment of a quoted value of six or more quote-free characters to a secret-named key.
ASSIGNMENT_PATTERN = r"(?i)(api_key|api-key|apikey|password|secret)" + _WS + "=" + _WS + r"""("[^"']{6,}"|'[^"']{6,}')"""


def secret_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, line, kind)`` for every line holding a token (``token``) or else an assignment."""
    lines = docs.filter(F.col(text_col).isNotNull() & (F.length(text_col) > 0)).select(
        id_col, F.posexplode(F.split(F.col(text_col), LINE_BREAK)).alias("_pos", "_line")
    )
    kind = F.when(F.col("_line").rlike(TOKEN_PATTERN), F.lit("token")).when(
        F.col("_line").rlike(ASSIGNMENT_PATTERN), F.lit("assignment"))
    found = lines.select(id_col, (F.col("_pos") + 1).cast("int").alias("line"), kind.alias("kind"))
    return found.filter(F.col("kind").isNotNull())


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Locations of credential-looking lines in the document table; the matched text is dropped
    inside the scan and never reaches the output."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return secret_lines(docs)


SCAN_SECRETS_SQL = r"""
WITH l AS (SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line_text,
                  unnest(generate_series(1, len(regexp_split_to_array(text, '\r\n|\r|\n')))) AS line
           FROM documents WHERE text IS NOT NULL AND text <> '')
SELECT doc_id, CAST(line AS INTEGER) AS line,
       CASE WHEN regexp_matches(line_text, 'KGAT_[A-Za-z0-9]+') THEN 'token' ELSE 'assignment' END AS kind
FROM l
WHERE regexp_matches(line_text, 'KGAT_[A-Za-z0-9]+')
   OR regexp_matches(line_text, '(?i)(api_key|api-key|apikey|password|secret)[ \t\n\x0B\f\r]*=[ \t\n\x0B\f\r]*("[^"'']{6,}"|''[^"'']{6,}'')')
"""
