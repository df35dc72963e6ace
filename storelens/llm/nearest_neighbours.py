"""Nearest vectors by cosine, over few-dimensional random projections in a kd-tree.

Gaussian projections keep distances up to a chi-square factor. So vectors are verified in order
of their projected distance from the query, and the search stops once a vector as near as the
worst of the best found would, with the wanted confidence, have been projected nearer than all
that is left. Cells of one kd-tree spread the vectors over tasks; a query first searches its own
cell and then only the cells that this test can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

PROJECTED = 8
CONFIDENCE = 0.98
CELL_ROWS = 20_000
# Vectors that the cells' borders are fitted on. Every vector is then put into a cell.
SAMPLED_ROWS = 20_000
_LEAF_ROWS = 64


def chi_square_quantile(confidence: float, degrees: int) -> float:
    """The value that a chi-square sum with an even number of degrees stays below so often."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


@dataclass
class Cut:
    """Points below `at` in dimension `axis` go left."""

    axis: int
    at: float
    left: Cut | int
    right: Cut | int


def build_tree(points: np.ndarray, leaf_rows: float) -> tuple[Cut | int, np.ndarray, np.ndarray]:
    """A kd-tree with leaves of at most `leaf_rows` points, and the lower and upper corners of the leaves."""
    corners: list[tuple[np.ndarray, np.ndarray]] = []

    def grow(some: np.ndarray, low: np.ndarray, high: np.ndarray) -> Cut | int:
        if len(some) > leaf_rows:
            axis = int(np.ptp(some, axis=0).argmax())
            at = float(np.median(some[:, axis]))
            left = some[:, axis] < at
            if left.any():
                middle_high, middle_low = high.copy(), low.copy()
                middle_high[axis] = middle_low[axis] = at
                return Cut(axis, at, grow(some[left], low, middle_high), grow(some[~left], middle_low, high))
        corners.append((low, high))
        return len(corners) - 1

    wide = np.full(points.shape[1], np.inf)
    tree = grow(points, -wide, wide)
    return tree, np.array([c[0] for c in corners]), np.array([c[1] for c in corners])


def leaf_of(tree: Cut | int, points: np.ndarray) -> np.ndarray:
    """The number of the leaf that each point lies in."""
    result = np.empty(len(points), np.int32)
    todo = [(tree, np.arange(len(points)))]
    while todo:
        at, rows = todo.pop()
        if isinstance(at, Cut):
            left = points[rows, at.axis] < at.at
            todo += [(at.left, rows[left]), (at.right, rows[~left])]
        else:
            result[rows] = at
    return result


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


class CellIndex:
    """The vectors of one cell with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, reach: float):
        tree, self.low, self.high = build_tree(projected, _LEAF_ROWS)
        leaf = leaf_of(tree, projected)
        order = np.lexsort((ids, leaf))
        self.ids, self.vectors, self.projected, self.reach = ids[order], vectors[order], projected[order], reach
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.ends = np.searchsorted(leaf[order], np.arange(len(self.low) + 1))

    def nearest(self, own: int, vector: np.ndarray, projected: np.ndarray, k: int, worst: float) -> list[tuple[float, int]]:
        """The best (cosine, id) of up to k other vectors. `worst`: squared distance to beat, or infinity."""
        away = box_distance(projected, self.low, self.high)
        order = np.argsort(away, kind="stable")
        ids, scores, length = np.empty(0, np.int64), np.empty(0), np.sqrt((vector**2).sum())
        at, step = 0, 1
        while at < len(order) and away[order[at]] <= worst * self.reach:
            # All rows of the next leaves.
            ends = self.ends[order[at : at + step] + 1]
            sizes = ends - self.ends[order[at : at + step]]
            rows = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            at, step = at + step, 2 * step
            near = ((self.projected.take(rows, axis=0) - projected) ** 2).sum(axis=1) <= worst * self.reach
            rows = rows[near & (self.ids[rows] != own)]
            if len(rows) > k:
                # A matrix product is much faster, but rounds equal vectors apart. It only rules out rows that are clearly not among the best.
                rough = -(self.vectors.take(rows, axis=0) @ vector) / (self.lengths[rows] * length)
                rows = rows[~(rough > np.partition(rough, k - 1)[k - 1] + 1e-9)]
            found = (self.vectors[rows] * vector).sum(axis=1) / (self.lengths[rows] * length)
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, found])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                worst = min(worst, max(2 - 2 * scores[-1], 0) + 1e-9)
        return list(zip(scores.tolist(), ids.tolist()))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zeros."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1 if len(column) else 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    confidence: float = CONFIDENCE, seed: int = 0,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k nearest other vectors found for each query.

    score is the cosine in double precision; equal scores rank by smaller id. A query takes part
    in no result of its own. Vectors that are null, zero or hold null or non-finite components
    are left out, as queries too. All vectors must have the same number of components. Repeated
    queries count once. Fewer than k other vectors give fewer rows.
    """
    spark, reach = vectors.sparkSession, chi_square_quantile(confidence, PROJECTED)
    points = vectors.where(usable(vector)).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    # Of equal vectors, a query can only need the k + 1 with the smallest ids.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = stored(points.withColumn("_n", first).where(F.col("_n") <= k + 1).drop("_n"), "vectors")
    asked = queries.where(usable(vector)).select(F.col(vec_id).cast("long").alias("query"), F.col(vector).cast("array<double>").alias("q"))

    sample = _matrix(points.orderBy(F.xxhash64("id")).limit(SAMPLED_ROWS).select("v").toArrow().column(0))
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], PROJECTED))

    def project(some: np.ndarray) -> np.ndarray:
        some = some / np.abs(some).max(axis=1)[:, None]  # squares of huge or tiny components then stay finite
        return some / np.sqrt((some**2).sum(axis=1))[:, None] @ directions

    tree, low, high = build_tree(project(sample), len(sample) * CELL_ROWS / points.count())

    def put_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = leaf_of(tree, project(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cells)], ["id", "v", "cell"])

    def put_in_other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells that may still hold nearer vectors than the worst found in a query's own."""
        for batch in batches:
            if not len(batch):
                continue
            projected, worst = project(_matrix(batch.column(1))), batch.column(2).to_numpy()
            own = leaf_of(tree, projected)
            near = [np.flatnonzero(box_distance(p, low, high) <= w * reach) for p, w in zip(projected, worst)]
            near = [cells[cells != c] for cells, c in zip(near, own)]
            rows = pa.array(np.repeat(np.arange(len(near)), [len(n) for n in near]))
            cells = pa.array(np.concatenate(near).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(rows) for i in range(3)), cells], ["query", "q", "worst", "cell"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            rows = _matrix(held["v"])
            index = CellIndex(held["id"].to_numpy(), rows, project(rows), reach)
            wanted = _matrix(asked["q"])
            for own, v, p, worst in zip(asked["query"].to_pylist(), wanted, project(wanted), asked["worst"].to_pylist()):
                found += [(own, i, s) for s, i in index.nearest(own, v, p, k, worst)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    held = points.mapInArrow(put_in_cells, "id long, v array<double>, cell int").groupBy("cell")
    result = "query_id long, vec_id long, score double"
    at_home = asked.mapInArrow(put_in_cells, "query long, q array<double>, cell int").withColumn("worst", F.lit(float("inf")))
    first_found = stored(
        at_home.select("query", "q", "worst", "cell").groupBy("cell").cogroup(held).applyInArrow(search, result), "neighbours"
    )
    worst = first_found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.greatest(2 - 2 * F.min("score"), F.lit(0.0)) + 1e-9).alias("w"))
    elsewhere = asked.join(worst, F.col("query") == F.col("query_id"), "left").select(
        "query", "q", F.coalesce("w", F.lit(float("inf"))).alias("worst")
    ).mapInArrow(put_in_other_cells, "query long, q array<double>, worst double, cell int")
    found = first_found.union(elsewhere.groupBy("cell").cogroup(held).applyInArrow(search, result)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
