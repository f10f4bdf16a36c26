"""The Merkle manifest against a plain recursion over the same rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from foldsafe.llm import manifest
from foldsafe.llm.frames import table
from tests.conftest import sf_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, tree string, steps int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of some nodes, and each one's ``(before, after)`` siblings by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            first = place - place % 8
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 8])))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [place // 8 for place in places]
    return (nodes or [None])[0], paths


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row.lang].append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    climbed = {}
    for lang in names:
        trees[lang].sort(key=lambda row: (row.doc_id is not None, row.doc_id, leaf(row, row.text)))
        climbed[lang] = climb([leaf(row, row.text) for row in trees[lang]])
    root, upper = climb([climbed[lang][0] for lang in names])
    for lang, above in zip(names, upper):
        for row, path in zip(trees[lang], climbed[lang][1]):
            text, steps = row.text, path + above
            if text is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            folded = leaf(row, text)
            for before, after in steps:
                folded = digest(before, folded, after)
            yield (row.doc_id, leaf(row, row.text), climbed[lang][0], root, digest(*[a + b for a, b in steps]), folded, folded == root)


def check(docs):
    got = sorted(map(tuple, manifest.verified_manifest(docs).collect()))
    assert got == sorted(expected(docs.collect()))
    return got


def test_manifest_of_dirty_documents(spark):
    got = check(table(spark, sf_dir("odd"), "documents"))
    assert {row[-1] for row in got} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 8, 9, 66])
def test_small_trees(spark, count):
    """Made-up rows: NULL and empty fields, one language with a lone leaf, and columns that share names with inner ones."""
    rows = [(i, [None, "", "Ünï Text", "lower"][i % 4], None if i % 5 else "de", "x" if i % 3 else None, i, "t", 1) for i in range(count)]
    rows += [(900, "One Of Its Kind", "a", "b", None, "t", 1)] * (count > 1)
    check(spark.createDataFrame(rows, COLUMNS))


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(7, "Same Text", "en", "s", 9, "t", 1)] * 20 + [(7, "Other", "en", "s", 5, "t", 1)]
    assert len(check(spark.createDataFrame(rows, COLUMNS))) == 21
