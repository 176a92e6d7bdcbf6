"""Approximate nearest neighbours by largest inner product, found by counting collisions of projections."""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.vectors import matrix, usable

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024
# Windows reach this many times the distance of the last neighbour sought.
REACH = 1.1
# A neighbour falls short of its expected collisions by more than this many standard deviations in one case of 15.
SLACK = 1.5


def collisions_needed(reach: float, projections: int) -> float:
    """How many windows hold a vector that is ``1 / reach`` half widths away, but for one case in 15."""
    chance = erf(reach / sqrt(2))
    return projections * chance - SLACK * sqrt(projections * chance * (1 - chance))


class ProjectedRows:
    """A block of vectors with one sorted array for each projection.

    Vectors get one more component that gives all the length ``longest``. The largest inner product
    with a query is then the least distance from it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, projections: int):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, projections))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        projected = (vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(order.shape, np.uint16 if len(ids) < 1 << 16 else np.uint32)
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None], axis=1)

    def collisions(self, centre: np.ndarray, half: float) -> np.ndarray:
        """For each row, in how many sorted arrays it lies in the window around the query's place; one array for each of ``centre``."""
        ends = np.array([a.searchsorted((c - half, c + half)) for a, c in zip(self.sorted, centre, strict=False)])
        first, width = (x.astype(self.places.dtype) for x in (ends[:, :1], np.diff(ends)))
        # Places before the window wrap around to large numbers.
        inside = self.places[:len(centre)] - first < width
        return inside.view(np.uint8).sum(0, dtype=np.uint8 if len(centre) < 256 else np.uint16)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest rows found, nearest first, without the query's own."""
        centre, own = query @ self.directions[:-1], np.flatnonzero(self.ids == query_id)
        k = min(k, len(self.ids) - len(own))
        if not k:
            return self.ids[:0], query[:0]
        scores = np.full(len(self.ids), -np.inf)
        size = self.longest**2 + (query**2).sum()

        def probe_rows(rows: np.ndarray) -> float:
            """Compute the rows' inner products; the distance of the k-th nearest of them."""
            scores[rows] = (self.vectors[rows] * query).sum(1)
            scores[own] = -np.inf
            return sqrt(max(size - 2 * np.partition(scores[rows], -k)[-k], 0))

        # The rows that collide most say how near the k-th neighbour is at least. A few arrays give a first idea.
        half, probe, arrays = sqrt(size) / 4, min(3 * k + len(own), len(self.ids)), max(1, len(centre) // 4)
        while True:
            found = self.collisions(centre[:arrays], half)
            distance = probe_rows(np.argpartition(found, -probe)[-probe:])
            if arrays == len(centre) and half >= REACH * distance:
                break
            half, arrays = max(half, REACH * distance), len(centre)
        enough = found >= collisions_needed(half / max(distance, 1e-9 * half), len(centre))
        enough[own] = False
        more = np.flatnonzero(enough & np.isinf(scores))
        scores[more] = (self.vectors[more] * query).sum(1)
        known = np.flatnonzero(np.isfinite(scores))
        best = known[np.lexsort((self.ids[known], -scores[known]))[:k]]
        return self.ids[best], scores[best]


def _search(k: int, longest: float, projections: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            block = ProjectedRows(rows["vec_id"].to_numpy(), matrix(rows["vector"]), longest, projections)
            for query_id, query in zip(queries["query_id"].to_pylist(), matrix(queries["vector"]), strict=True):
                ids, scores = block.nearest(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))
    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, projections: int = 128, column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of largest inner product found.

    Each vector is projected on random lines. Around the query's place on every line a window
    opens, as wide as the distance of the ``k`` nearest vectors found so far asks for. A vector that
    lies in enough of the windows is compared exactly, in double precision. Queries and vectors meet in
    blocks, which bounds the memory of a task, and the blocks' results are merged. Equal scores
    go to the smaller id.

    Both tables need ``vec_id`` and ``column``, with one number of components throughout; other columns
    are ignored. Vectors that are null, empty or zero, or hold a component that isn't a finite number, take
    no part. A query is not its own neighbour. Of the rows that repeat a query's id, the least vector is
    the query; other repeated rows are vectors of their own. With fewer than ``k`` candidates, all are returned.
    """
    def taking_part(table: DataFrame) -> DataFrame:
        rows = table.where(usable(F.col(column))).select("vec_id", F.col(column).cast("array<double>").alias("vector"))
        return rows.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).where("square > 0")

    rows, asked = taking_part(vectors), taking_part(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    size = rows.agg(F.count("*").alias("rows"), F.max("square").alias("square")).first()
    blocks, groups = size["rows"] // ROWS_PER_BLOCK + 1, asked.count() // QUERIES_PER_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    tile = ["block", "group"]
    # As many partitions as tiles: a tile is much work for its few bytes.
    left = rows.select("vec_id", "vector", part("vec_id", blocks).alias("block"), every(groups).alias("group")).repartition(blocks * groups, *tile)
    right = asked.select("query_id", "vector", every(blocks).alias("block"), part("query_id", groups).alias("group")).repartition(blocks * groups, *tile)
    found = (left.groupBy(*tile).cogroup(right.groupBy(*tile))
             .applyInArrow(_search(k, sqrt(size["square"] or 0), projections), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
