"""Approximate neighbours against a comparison with all vectors, over invented vectors."""

import numpy as np
import pytest

from tickstream.llm import neighbours
from tickstream.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def search(spark, rows, k, step=20):
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA)
    found = {}
    for r in nearest_vectors(table.where(f"vec_id % {step} = 0"), table, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def nearest(rows, query_id, k):
    rows = [(i, np.array(v, np.float32).astype(float)) for i, v in rows]
    query = dict(rows)[query_id]
    return sorted((-(v * query).sum(), i) for i, v in rows if i != query_id)[:k]


@pytest.mark.parametrize("kind", ["scattered", "clustered", "long and short"])
def test_finds_nine_of_ten_true_neighbours(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 900)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 48))
    if kind == "clustered":
        vectors = vectors[rng.integers(0, 30, 3000)] + 0.2 * vectors
    if kind != "long and short":
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    else:
        vectors *= rng.uniform(0.1, 3, (3000, 1))
    rows = list(enumerate(vectors.tolist()))
    found, hits = search(spark, rows, 20), 0
    assert set(found) == set(range(0, 3000, 20))
    for query_id, got in found.items():
        want = nearest(rows, query_id, 20)
        assert [r for r, *_ in got] == list(range(1, 21)) and query_id not in [i for _, i, _ in got]
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        hits += len({i for _, i, _ in got} & {i for _, i in want})
    assert hits >= 0.9 * 20 * len(found)


def test_few_equal_and_unusable_vectors(spark):
    same, nan, inf = [0.5, 0.25, 0.0], float("nan"), float("inf")
    rows = [(i, same) for i in range(30)] + [(40, [0.0] * 3), (60, None), (80, [nan, 0.0, 1.0]), (100, [inf, 0.0, 1.0]), (101, []), (120, [None, 1.0, 1.0])]
    assert search(spark, rows, 5) == {q: [(r, i, 0.3125) for r, i in enumerate([i for i in range(7) if i != q][:5], 1)] for q in (0, 20)}
    few = [(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (2, [0.5, 0.5])]
    assert search(spark, few, 20) == {0: [(1, 2, 0.5), (2, 1, -1.0)]}
    assert search(spark, few[:1], 20) == {} == search(spark, [(20, None)], 20)
    assert search(spark, [*few, few[0]], 20) == {0: [(1, 2, 0.5), (2, 1, -1.0)]}
