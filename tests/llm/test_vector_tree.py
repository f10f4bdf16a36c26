"""The cluster tree against brute force."""

import numpy as np
import pytest

from foldsafe.llm import vector_tree as vt
from foldsafe.llm.frames import table
from tests.conftest import sf_dir


def brute_force(rows, k=20):
    usable = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    ids, vectors = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    for place in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[place]
        order = np.lexsort((ids, -score.round(12)))
        order = order[order != place][:k]
        yield int(ids[place]), dict(zip(ids[order].tolist(), score[order])), vectors


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_recall_and_scores(spark, scale):
    rows = [tuple(row) for row in table(spark, sf_dir(scale), "embeddings").select("vec_id", "embedding").collect()]
    got = vt.embedding_neighbourhoods(spark, sf_dir(scale)).toPandas()
    vector = dict(rows)
    hits = wanted = 0
    for query, exact, _ in brute_force(rows):
        mine = got[got.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21)) and query not in set(mine.vec_id)
        assert np.allclose(mine.score, [np.dot(np.array(vector[query], float), np.array(vector[i], float)) for i in mine.vec_id], atol=1e-12)
        assert list(zip(-mine.score, mine.vec_id)) == sorted(zip(-mine.score, mine.vec_id))
        hits += len(set(mine.vec_id) & set(exact))
        wanted += len(exact)
    assert hits >= 0.9 * wanted


def test_clustered_vectors_leave_most_leaves_unvisited():
    random = np.random.default_rng(3)
    middles = random.normal(size=(40, 16)) * 10
    vectors = middles[random.integers(0, 40, 8000)] + random.normal(size=(8000, 16))
    tree = vt.grow_tree(vectors)
    assert tree.leaves > 20
    first = tree.visits(vectors[:200], tree.leaves)
    assert [sorted(order) for order in first.tolist()] == [sorted(n for n, below in enumerate(tree.children) if not below)] * 200
    assert np.mean(np.argmax(first == tree.leaf_of(vectors[:200])[:, None], axis=1)) < 3


def test_copies_ties_and_unusable_vectors(spark):
    """Made-up rows: a crowd of copies, repeated ids, another length, and vectors that take no part."""
    rows = [(i, [1.0, 2.0]) for i in range(1, 700)] + [(20, [1.0, 2.0, 3.0]), (20, [1.0, 0.0]), (None, [9.0, 9.0])]
    rows += [(800, None), (801, [0.0, 0.0]), (802, [None, 1.0]), (803, [float("nan"), 1.0]), (804, [float("inf"), 1.0]), (805, [])]
    vectors = vt.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    assert vectors.count() == 701
    got = vt.nearest(vectors, vectors.filter("vec_id = 20"), k=3, wanted_recall=1.0).collect()
    assert sorted((row["rank"], row.vec_id, row.score) for row in got) == sorted(
        [(1, 1, 5.0), (2, 2, 5.0), (3, 3, 5.0)] * 2 + [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors(spark, count):
    vectors = vt.usable_vectors(spark.createDataFrame([(20 * i, [1.0, float(i)]) for i in range(count)], "id long, v array<double>"), "id", "v")
    assert vt.nearest(vectors, vectors).count() == count * max(0, count - 1)
