"""Approximate nearest neighbours through a few stable projections and kd-trees.

Vectors are projected to a handful of dimensions with normally distributed
weights.  For two vectors at distance d, the squared distance of their
projections is d² times a chi-square variable, whatever the vectors are.  A
query therefore looks at projected neighbours from near to far, measures their
true distance, and stops once the next one is so far away that a closer vector
behind it would be a chi-square outlier.

The rows are dealt to cells by a kd-tree over the projections of a sample.  A
first pass over a query's own cell bounds its neighbours' distance; a second
visits only the cells within the stopping distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
#: Chance that a true neighbour is reached before the search stops.
REACH = 0.99
#: Projected vectors that shape the cells at most, rows of a cell on average, queries taken together.
SAMPLE_ROWS = 50_000
CELL_ROWS = 10_000
QUERY_BLOCK = 100_000
LEAF_ROWS = 64
SEED = 7


def chi_square_bound(freedom: int, share: float) -> float:
    """The value that a chi-square variable with an even number of degrees stays under with chance ``share``."""

    def above(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - share else (low, middle)
    return high


class KdTree:
    """Splits points at medians until at most ``leaf_rows`` are together or all are equal."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.leaves: list[np.ndarray] = []  # row numbers
        self.root = self._split(points, np.arange(len(points)), leaf_rows)

    def _split(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> tuple | int:
        own = points[rows]
        if len(rows) > leaf_rows:
            axis = int(np.ptp(own, axis=0).argmax())
            cut = float(np.median(own[:, axis]))
            right = own[:, axis] > cut
            if not right.any():  # half of the points or more share the largest value
                right = own[:, axis] >= cut
            if not right.all():
                return axis, cut, *(self._split(points, rows[side], leaf_rows) for side in (~right, right))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def near(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """(squared distance of its box at least, leaf) for all leaves, from near to far."""
        queue, order = [(0.0, 0, self.root, ())], 1
        while queue:
            distance, _, node, gaps = heapq.heappop(queue)
            while not isinstance(node, int):
                axis, cut, left, right = node
                gap = float(point[axis]) - cut
                node, other = (right, left) if gap > 0 else (left, right)
                crossed = {**dict(gaps), axis: gap * gap}
                heapq.heappush(queue, (sum(crossed.values()), order, other, tuple(crossed.items())))
                order += 1
            yield distance, node


def _reach(point: np.ndarray, factor: float, bound: float) -> float:
    """Squared projected distance to search, with room for rounding in the projections."""
    return factor * bound**2 + 1e-9 * (1 + float(point @ point))


def _weights(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, PROJECTIONS))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column of equally long lists as rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """Distinct (id, vector) rows whose vectors can be compared."""
    value = F.col(column).cast("array<double>")
    sound = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), value.alias("vector")).where(
        F.col("id").isNotNull() & sound & F.exists(value, lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes.size if sizes else 0)) if sizes else rows


def _cells(index: DataFrame, size: int) -> KdTree:
    """A tree over a bounded sample whose leaves are cells of about ``CELL_ROWS`` rows of the whole index."""
    total = index.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    rows = index.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))).select("vector").toArrow()
    points = _matrix(rows["vector"]) @ _weights(size) if len(rows) else np.zeros((1, PROJECTIONS))
    return KdTree(points, max(1, int(len(points) * CELL_ROWS / max(total, 1))))


def _with_cells(rows: DataFrame, tree: KdTree, size: int, factor: float | None) -> DataFrame:
    """One row per cell to visit: the own cell, or all within ``factor`` times the squared ``bound``."""
    schema = rows.select("*", F.lit(0).alias("cell")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _weights(size)
        for batch in batches:
            if not batch.num_rows:
                continue
            take, cells = [], []
            bounds = batch.column("bound").to_pylist() if factor else [0.0] * batch.num_rows
            for i, (point, bound) in enumerate(zip(_matrix(batch.column("vector")) @ weights, bounds, strict=True)):
                for distance, cell in tree.near(point):
                    if factor and distance > _reach(point, factor, bound):
                        break
                    take.append(i)
                    cells.append(cell)
                    if not factor:
                        break
            found = batch.take(pa.array(take))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(cells, pa.int32())], schema.names)

    return rows.mapInArrow(run, schema)


def _search(index: DataFrame, queries: DataFrame, neighbours: int, size: int) -> DataFrame:
    """The nearest rows of each query within each cell it visits, no farther than its bound."""
    factor = chi_square_bound(PROJECTIONS, REACH)

    def one(tree: KdTree, vectors, points, ids, query, place, own: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        best, names = np.empty(0), np.empty(0, dtype=np.int64)
        for distance, leaf in tree.near(place):
            reach = _reach(place, factor, bound)
            if distance > reach:  # a nearer vector would be an outlier from here on
                break
            rows = tree.leaves[leaf]
            rows = rows[(((points[rows] - place) ** 2).sum(axis=1) <= reach) & (ids[rows] != own)]
            found = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            best, names = np.concatenate([best, found]), np.concatenate([names, ids[rows]])
            order = np.lexsort((names, best))[:neighbours]
            best, names = best[order], names[order]
            if len(best) == neighbours:
                bound = min(bound, best[-1])
        return best, names

    def run(cell: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if len(cell) and len(asked):
            vectors, ids = _matrix(cell["vector"]), cell["id"].to_numpy()
            weights = _weights(size)
            points = vectors @ weights
            tree, wanted = KdTree(points, LEAF_ROWS), _matrix(asked["vector"])
            for query, own, bound in zip(wanted, asked["id"].to_pylist(), asked["bound"].to_pylist(), strict=True):
                best, names = one(tree, vectors, points, ids, query, query @ weights, own, bound)
                found["query_id"].append(np.full(len(names), own))
                found["id"].append(names)
                found["score"].append(best)
        kinds = {"query_id": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({k: np.concatenate([np.empty(0, kinds[k]), *v]) for k, v in found.items()})

    keys = ("cell", "block")
    return (
        index.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInArrow(run, "query_id bigint, id bigint, score double")
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Nearest other rows of each query by Euclidean distance.

    ``queries`` has the columns of ``vectors``.  Returns ``query_id, rank,
    <key>, score`` with ranks from 1 and distances measured on the original
    vectors in double precision; ties go to the smaller id.  About
    :data:`REACH` of the true neighbours are found, or more.

    Rows without id, with a null, empty or zero vector, with null or
    non-finite components, or of another length than most vectors take no
    part.  Rows that repeat an id and its vector count once.  A query gets
    fewer rows if there are fewer candidates; empty tables give no rows.
    """
    index, asked = _usable(vectors, key, column), _usable(queries, key, column).distinct()
    first = index.select(F.size("vector")).first()
    size = first[0] if first else 0
    asked = asked.where(F.size("vector") == size)
    # Of equal vectors only the smallest ids can be an answer: one more than asked for, as a query skips itself.
    copies = Window.partitionBy("vector").orderBy("id")
    index = index.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= neighbours + 1)
    index = index.dropDuplicates(["vector", "id"]).select("id", "vector")
    tree = _cells(index, size)
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    index = _with_cells(index, tree, size, None).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def searched(visits: DataFrame) -> DataFrame:
        return _search(index, visits, neighbours, size)

    start = _with_cells(asked.withColumn("bound", F.lit(float("inf"))), tree, size, None)
    farthest = searched(start).groupBy("query_id").agg(F.max("score").alias("far"), F.count("*").alias("found"))
    bound = F.when(F.col("found") == neighbours, F.col("far")).otherwise(float("inf"))
    bounded = asked.join(farthest, asked.id == farthest.query_id, "left").select(*asked.columns, bound.alias("bound"))
    found = searched(_with_cells(bounded, tree, size, chi_square_bound(PROJECTIONS, REACH)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
