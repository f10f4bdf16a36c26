"""Registry parsing against Python's csv module, on the stored registries and on made-up text."""

import csv
import io
import re
from collections import Counter

import pytest
from foldsafe.sources.registry import checked_records

from .conftest import duck, sf_dir
from .test_text_audit import by_hand

# Registries made up for this test: quoted breaks and commas, doubled quotes, blank lines, wrong widths, repeated and empty ids.
TEXTS = [
    'experiment_id,model,notes\ne1,gbdt,"two\nlines, one ""field"""\r\n\ne2,mlp\ne1,cat,\n,a,b\n,a,b\nE1,5" wide,x',
    "experiment_id,notes\na,",
    "experiment_id,notes",
    "",
    None,
    'experiment_id,notes\r\na,"' + '""' * 50_000 + '"\r\n' + "\r\n" * 3,
]


def parsed(text):
    """``(record, fields, wrong width, repeated id)`` of every record after the header."""
    rows = list(csv.reader(io.StringIO(text or "", newline="")))
    ids = Counter(r[0] for r in rows[1:] if r)
    return [(i, r, len(r) != len(rows[0]), bool(r and r[0] and ids[r[0]] > 1)) for i, r in enumerate(rows[1:], start=1)]


def test_made_up_registries_match_csv_module(spark):
    files = spark.createDataFrame(list(enumerate(TEXTS)), "file_id bigint, content string")
    got = sorted((r.file_id, r.record, r.fields, r.wrong_width, r.repeated_id) for r in checked_records(files).collect())
    assert got == [(i, *record) for i, text in enumerate(TEXTS) for record in parsed(text)]


def registries(root):
    return duck(root).execute("SELECT file_id, content FROM project_files WHERE path LIKE '%/experiments.csv' ORDER BY file_id").fetchall()
