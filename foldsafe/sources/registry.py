"""Run registries as raw CSV text, one whole file per row.

A registry's records and fields are cut out with built-in regular expressions, so files are parsed
in parallel inside the JVM. Quoted fields may hold commas, line breaks and doubled quotes. Every
repetition in the patterns is possessive: it never backtracks, and long fields need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An optional quoted part, then anything up to the next comma or line break.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?+(?:[^,\r\n]|\r(?!\n))*+'
RECORD = rf"(?!\z)(?:{FIELD},)*+{FIELD}(?:\r?\n|\z)"
QUOTED = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?+(.*)\z'
# An optional minus, digits and optionally a point with digits, between spaces.
NUMBER = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED, 2))).otherwise(field)


def _fields(record: Column) -> Column:
    """The fields of one record; a blank line has none."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    return F.when(record.rlike(r"\A\r?\n\z"), F.array().cast("array<string>")).otherwise(F.transform(found, _unquoted))


def checked_records(files: DataFrame, id_col: str = "file_id", text_col: str = "content") -> DataFrame:
    """``(id, record, header, fields, wrong_width, repeated_id)`` for every record after a file's header.

    Records are numbered from 1, blank lines included. ``repeated_id``: the first field is not empty
    and another record of the file, of any width, starts with the same text. Empty and NULL
    texts have no records. A file is one row, so the groups counted here never outgrow a row.
    """
    lines = files.select(id_col, F.regexp_extract_all(text_col, F.lit(RECORD), F.lit(0)).alias("_lines"))
    headed = lines.select(id_col, _fields(F.get("_lines", F.lit(0))).alias("header"), "_lines")
    records = headed.select(id_col, "header", F.posexplode("_lines").alias("record", "_line")).filter("record > 0").select(
        id_col, "record", "header", _fields(F.col("_line")).alias("fields"))
    named = records.withColumn("_first", F.get("fields", F.lit(0)))
    sharing = F.count(F.lit(1)).over(Window.partitionBy(id_col, "_first"))
    return named.select(
        id_col, "record", "header", "fields", (F.size("fields") != F.size("header")).alias("wrong_width"),
        (F.coalesce(F.col("_first") != "", F.lit(False)) & (sharing > 1)).alias("repeated_id"))


def named_field(name: str) -> Column:
    """The field under a header name, wherever it stands; NULL if empty or absent."""
    at = F.array_position("header", name).cast("int") - 1
    return F.nullif(F.get("fields", at), F.lit(""))


def as_number(text: Column) -> Column:
    """A plainly written number as a double; anything else is NULL."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))
