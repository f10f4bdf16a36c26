"""Token alignment against plain loops over the two libraries' own encodings."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldsafe.llm import token_alignment as ta
from foldsafe.llm.frames import written
from tests.conftest import sf_dir

# Made up for this test: white space, characters outside the vocabularies, special strings, and a lower block that reads as a space.
ODD = [None, "", " ", "  two  spaces ", "a\n\n\tb", "Ünï 日本語 🙂🙂", "<|endoftext|></s>", "lower ▁ block", "x\0y", "ok", "ok", "ab " * 5000]


@given(st.sets(st.integers(1, 400), min_size=1), st.sets(st.integers(1, 400)))
def test_galloping_finds_all_common_offsets(a, b):
    a, b = (np.array(sorted(side | {401})) for side in (a, b))
    i, j = ta.common_ends(a, b)
    assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def plain_groups(text, tokenizer, pieces, a_bytes, b_bytes):
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    wanted = (" " + text).encode()
    if not text or b"".join(a_bytes[i] for i in a) != wanted or b"".join(b_bytes[i] for i in b) != wanted:
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if at_a <= at_b:
            left.append(a.pop())
            at_a += len(a_bytes[left[-1]])
        else:
            right.append(b.pop())
            at_b += len(b_bytes[right[-1]])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_alignment_matches_loops(spark, folder):
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    a_bytes = {number: token for token, number in ta.read_byte_vocabulary(paths[0]).items()}
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").select("doc_id", "text").filter("doc_id < 300").union(
        spark.createDataFrame([(1000 + i, text) for i, text in enumerate(ODD)], "doc_id long, text string"))
    rows = docs.collect()
    groups = [plain_groups(row.text or "", tokenizer, pieces, a_bytes, ta.piece_bytes(pieces)) for row in rows]
    counts = Counter((left[-1], right[-1]) for found in groups for left, right in found)
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)

    def expected(row, found):
        links = [(left[-1], right[-1]) for left, right in found]
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in found)
        return (row.doc_id, sum(len(left) for left, _ in found), sum(len(right) for _, right in found), len(found), text, len(links),
                sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))

    aligned = written(ta.align_tokens(docs, *paths).withColumn("row", F.monotonically_increasing_id()), "aligned")
    got = ta.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    key = lambda row: (row[0], row[4])
    assert sorted(map(tuple, got.collect()), key=key) == sorted((expected(*pair) for pair in zip(rows, groups)), key=key)
    assert sum(bool(found) for found in groups) > 250


def test_digests_and_missing_tokens(spark, folder, tmp_path):
    """Made-up rows with a NULL, an empty text and columns that share names with results."""
    rows = [(1, None, 1, "x"), (2, "", 2, "x"), (3, "two words", 3, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in ta.document_alignment(spark, str(tmp_path), folder).collect()}
    assert got[1].groups_sha256 == got[2].groups_sha256 == "" and got[1].n_a == got[2].count_sum == 0
    assert got[3].n_groups == got[3].n_links == got[3].n_best == 2
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert ta.document_alignment(spark, f"{tmp_path}/none", folder).count() == 0
    assert got[3].groups_sha256 != hashlib.sha256(b"").hexdigest()
