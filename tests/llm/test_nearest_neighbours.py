"""Nearest vectors against a search through all of them."""

import math

import numpy as np
import pytest

from storelens.llm import nearest_neighbours as nn


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")


@pytest.mark.parametrize("cell_rows", [300, 20_000])
def test_recall(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nn, "CELL_ROWS", cell_rows)
    vectors = np.random.default_rng(2).normal(size=(3000, 24)).astype(np.float32)
    df = table(spark, enumerate(vectors.tolist()))
    found = nn.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    wide = vectors.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1)[:, None]
    hits = 0
    for query in range(0, 3000, 50):
        cosine = unit @ unit[query]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(math.isclose(s, cosine[i], abs_tol=1e-12) for _, i, s in mine)
        cosine[query] = -2
        hits += len({i for _, i, _ in mine} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits / 300 >= 0.9


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [3, 0]), (3, [0, 1]), (4, [0, 0]), (5, None), (6, [None, 1]), (7, [float("nan"), 1]), (8, [float("inf"), 1])]
    df = table(spark, rows + [(i, [5, 0]) for i in range(100, 130)])
    found = nn.nearest_neighbours(df, df.where("vec_id < 10").union(df.where("vec_id = 0")), k=3)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {0: [1, 2, 100], 1: [0, 2, 100], 2: [0, 1, 100], 3: [0, 1, 2]}


def test_few_and_no_vectors(spark):
    df = table(spark, [(0, [1, 0]), (1, [1, 1])])
    assert [(r["query_id"], r["vec_id"]) for r in nn.nearest_neighbours(df, df).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert nn.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_cell_ranks_close_and_odd_vectors_as_exact_cosines_do():
    rows = np.random.default_rng(3).normal(size=(40, 24))
    rows = np.concatenate([rows, 2 * rows, rows, rows + 1e-12, 1e-200 * rows[:3], 1e200 * rows[:3]])
    ids = np.random.default_rng(4).permutation(len(rows))
    with np.errstate(all="ignore"):
        index = nn.CellIndex(ids, rows, rows[:, : nn.PROJECTED], math.inf)
        for query in (0, 1, 50):
            found = index.nearest(ids[query], rows[query], rows[query, : nn.PROJECTED], 5, 1.0)
            lengths = np.sqrt((rows**2).sum(axis=1))
            cosine = (rows * rows[query]).sum(axis=1) / (lengths * lengths[query])
            best = [i for i in np.lexsort((ids, -cosine)) if i != query][:5]
            assert found == [(cosine[i], ids[i]) for i in best]
