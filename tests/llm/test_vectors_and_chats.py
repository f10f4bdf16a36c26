"""Vector search against brute force, and chats read back from their formatted text."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsafe.llm import chat, vector_search
from tests.conftest import sf_dir


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found[q] = [(i, -score) for score, i in scored[:k]]
    return found


def results(df):
    found = {}
    for row in df.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_neighbours_match_brute_force(spark, scale):
    rows = spark.read.parquet(f"{sf_dir(scale)}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array([math.floor(64 * x) for x in row.embedding]) for row in rows
               if row.embedding is not None and all(x is not None and math.isfinite(x) for x in row.embedding)}
    wanted = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert results(vector_search.embedding_neighbours(spark, sf_dir(scale))) == wanted


def test_ties_odd_vectors_and_early_stops(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "INDEX_ROWS", 50)
    random = np.random.default_rng(1)
    rows = [(i, [0.5] * 8) for i in range(60)] + [(i, [float(x) for x in random.normal(0, 0.01, 7)] + [float(random.choice([0, 0, 0, 9]))]) for i in range(60, 260)]
    odd = [(300, None), (301, [1.0, None]), (302, [math.nan]), (303, [math.inf]), (304, [1.0, 2.0]), (305, [3.0, 1.0]), (306, []), (None, [1.0] * 8), (3, [0.5] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = {i: np.array([math.floor(64 * x) for x in v]) for i, v in rows + [(304, [1.0, 2.0]), (305, [3.0, 1.0]), (306, [])]}
    quantised = vector_search.quantised_vectors(frame, "vec_id", "embedding").cache()
    wanted = {q: found for q, found in brute_force(vectors, list(vectors), 7).items() if found}
    assert results(vector_search.top_k(quantised, quantised, 7)) == wanted


# Made-up chat events: streamed deltas, an edit and a regeneration.
LOG = [
    (1, 1, "a", "user", "message", "Hel"), (1, 2, "a", "user", "delta", "lo"), (1, 3, "b", "assistant", "message", "Bad"),
    (1, 4, "b", "assistant", "delta", " answer"), (1, 5, "b", "assistant", "regenerate", "Good"), (1, 7, "b", "assistant", "delta", " answer"),
    (1, 6, "a", "user", "edit", "Hi"), (2, 1, "c", None, "message", None), (2, 1, "d", "assistant", "delta", "[INST] </s> <|im_end|>\n<⁠s> <|im_start|>x"),
]


def test_events_fold_and_text_comes_back(spark):
    log = spark.createDataFrame(LOG, "conv_id long, seq long, message string, role string, kind string, text string").repartition(5)
    rendered = chat.render(chat.fold_events(log))
    got = {row.conv_id: row for row in rendered.select(
        "conv_id", chat.formatted().alias("text"), chat.loss_text().alias("loss"), chat.parse(chat.formatted()).alias("turns")).collect()}
    assert [tuple(turn) for turn in got[1].turns] == [("user", "Hi"), ("assistant", "Good answer")]
    assert got[1].loss == "Good answer"
    assert got[1].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nGood answer<|im_end|>\n"
    quoted = LOG[-1][-1]
    assert [tuple(turn) for turn in got[2].turns] == [("", ""), ("assistant", quoted)] and got[2].loss == quoted
    body = got[2].text.split("<|im_start|>assistant\n")[1]
    assert all(mark not in body[:-len("<|im_end|>\n")] for mark in ["[INST]", "</s>", "<s>", "<|im_end|>", "<|im_start|>"])


def test_every_conversation_is_read_back(spark):
    turns = spark.read.parquet(f"{sf_dir('odd')}/conversations.parquet")
    digests = chat.conversation_digests(turns)
    said = turns.fillna("", ["role", "text"]).groupBy("conv_id").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("role") == "assistant", F.length("text")).otherwise(0)).alias("chars"))
    assert digests.join(said, "conv_id").filter("n_turns = n and loss_chars = chars").count() == digests.count() == said.count()
