"""Exact top-k inner product search, implemented as a join over Voronoi cells.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using
MapReduce" (2012). One extra coordinate maps all vectors onto a sphere, where a larger inner product
means a smaller distance, so the triangle inequality applies. Then:

1. Assign queries and data rows to the cell of their nearest pivot.
2. Use per-cell statistics to bound the distance from any query in a cell to its k-th neighbour.
3. Group the query cells. Replicate each data row only to groups where it could be a neighbour.
4. Search each group locally. Its queries are split into blocks and its data into shards, so
   no task exceeds the configured sizes, however skewed the cells are.

How much step 3 prunes depends on the data. Clustered vectors mostly stay within their own group.
Uniformly distributed high-dimensional vectors are replicated to every query block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    desc,
    exists,
    floor,
    greatest,
    isnull,
    lit,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FractionalType

from opslens.functions.basics import ColumnOrName
from opslens.llm.arrays import (
    Batches,
    map_batches,
    mix,
    ranges,
    iter_row_blocks,
    iter_sorted_groups,
)
from opslens.llm.documents import get_shuffle_partitions
from opslens.operators.ordering import top_per_group

TASK_BYTES = 64 * 2**20
MOST_TASKS = 2**17
PIVOT_BOUNDS = 256, 1024
SAMPLE_PER_PIVOT = 16
LLOYD_PASSES = 5
ROWS_PER_PRODUCT = 1024

# Upper bound on the floating-point rounding error of distances on the unit sphere.
SLACK = 1e-6

# Integer types keyed by magnitude bits. Vectors are shuffled as the narrowest type that fits.
_INTEGERS = {7: "tinyint", 15: "smallint", 31: "int", 63: "bigint"}


def knn_join(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    pivots: int | None = None,
    block_queries: int | None = None,
    shard_rows: int | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest-scoring data rows.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Fractional types are
    rejected; see :func:`quantise_vector`. A query never matches a row with its own id. Ties are
    broken by smallest id, and all candidates are returned if there are fewer than ``k``. Pivots are
    fitted on ``16 * pivots`` data rows. By default their number grows with the data, and a block or
    shard holds as many vectors as fit in ``task_bytes``. These settings affect performance only,
    never the result.

    Rows with a null id, vector or component are dropped. Short vectors are zero-padded. Duplicate
    data rows are separate candidates, while queries are deduplicated by id, keeping the minimum
    vector. Scores that overflow 64 bits are clamped. Empty input returns no rows, and other columns
    are ignored.
    """
    if any(
        n is not None and n < 1
        for n in (k, pivots, block_queries, shard_rows, task_bytes)
    ):
        raise ValueError("k and all sizes must be positive")
    spark = data.sparkSession
    data = _filter_valid_vectors(data)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    combined = data.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    magnitude = greatest(array_max("vector"), -1 - array_min("vector"))
    n_rows, max_magnitude = combined.agg(
        F.count("*"), zeroifnull(F.max(magnitude))
    ).first()
    dtype = f"array<{next(name for bits, name in _INTEGERS.items() if max_magnitude < 2**bits)}>"
    combined = combined.withColumn("vector", col("vector").cast(dtype))
    space = _fit_pivot_space(
        data, pivots or sorted([*PIVOT_BOUNDS, math.isqrt(n_rows) // 8])[1]
    )

    capacity = max(task_bytes // (8 * space.dimensions + 16 * k), 1)
    block_queries = block_queries or capacity
    shard_rows = shard_rows or min(
        capacity, n_rows // get_shuffle_partitions(spark) + ROWS_PER_PRODUCT
    )
    routes = _plan_routes(
        space, _summarise_cells(combined, space, k), k, block_queries, shard_rows
    )

    # Safe to broadcast: the plan holds at most pivots x pivots bounds, regardless of data size.
    routed = map_batches(
        combined,
        _route_to_tasks,
        f"task bigint, vec_id bigint, vector {dtype}, is_query boolean",
        routes=spark.sparkContext.broadcast(routes),
    )
    n_tasks = sum(group.blocks * group.shards for group in routes.groups)
    shuffled = routed.repartitionById(
        sorted([1, n_tasks, MOST_TASKS])[1], col("task").cast("int")
    )
    ordered = shuffled.sortWithinPartitions("task", desc("is_query"), "vec_id")
    candidates = map_batches(
        ordered, _search_neighbours, "query_id bigint, vec_id bigint, score bigint", k=k
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("row_no").alias("rank"), "vec_id", "score")


def quantise_vector(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(scale * value))

    return transform(vector, quantise_component).alias("vector")


@dataclass(frozen=True)
class PivotSpace:
    """The unit sphere on which vectors are compared, and the pivots that partition it."""

    dimensions: int
    longest_norm: float
    pivots: np.ndarray | None = None

    def place(self, vectors: pa.Array, is_query: np.ndarray) -> np.ndarray:
        """Project vectors onto the unit sphere.

        Queries are normalised to unit length. Data vectors are divided by the maximum norm and
        augmented with an extra coordinate.
        """
        points = _vectors_to_matrix(vectors, self.dimensions).astype(float)
        scales = np.where(is_query, np.linalg.norm(points, axis=1), self.longest_norm)
        points /= np.maximum(scales, 1)[:, None]
        extra_coord = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return np.column_stack([points, np.where(is_query, 0, extra_coord)])

    def pivot_distances(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the distance from each row to each pivot."""
        is_query = rows["is_query"].to_numpy(zero_copy_only=False)
        return _pairwise_distances(self.place(rows["vector"], is_query), self.pivots)


@dataclass(frozen=True)
class CellSummary:
    """Per-cell counts and radii of queries and data, plus the data rows nearest each pivot."""

    query_counts: np.ndarray
    query_radii: np.ndarray
    data_counts: np.ndarray
    data_radii: np.ndarray
    inner_cells: np.ndarray
    inner_distances: np.ndarray


@dataclass(frozen=True)
class CellGroup:
    """Query cells that are processed together by ``blocks * shards`` consecutive tasks."""

    cells: np.ndarray
    first_task: int
    blocks: int
    shards: int


@dataclass(frozen=True)
class RoutingPlan:
    """A mapping of rows to tasks. ``horizons`` bounds each cell's k-th neighbour distance."""

    space: PivotSpace
    pivot_gaps: np.ndarray
    query_radii: np.ndarray
    horizons: np.ndarray
    groups: list[CellGroup]

    def matters(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of which data rows may lie within each query cell's distance bound."""
        ball_bound = distances - self.query_radii
        # Queries lie on their own pivot's side of the hyperplane halfway to the row's pivot.
        sq_diff = np.square(distances) - np.square(distances.min(axis=1, keepdims=True))
        plane_bound = (sq_diff - SLACK) / (
            2 * self.pivot_gaps[distances.argmin(axis=1)] + SLACK
        )
        return np.maximum(ball_bound, plane_bound) <= self.horizons


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    if isinstance(rows.select(col("vector")[0]).schema[0].dataType, FractionalType):
        raise ValueError("vectors must hold integers, so quantise them first")
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.where(col("vec_id").isNotNull() & ~exists("vector", isnull))


def _fit_pivot_space(data: DataFrame, pivots: int) -> PivotSpace:
    """Find the maximum dimension and norm, then run k-means on a bounded, deterministic sample."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    dimensions, max_norm = data.agg(
        F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    space = PivotSpace(dimensions or 0, max_norm or 0.0)
    sample = data.orderBy(xxhash64("vec_id")).limit(SAMPLE_PER_PIVOT * pivots).toArrow()
    points = space.place(sample["vector"].combine_chunks(), np.zeros(len(sample), bool))
    centroids = np.unique(points[:pivots], axis=0)
    if not len(centroids):
        return PivotSpace(0, 0.0, np.ones((1, 1)))
    for _ in range(LLOYD_PASSES):
        cells = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return PivotSpace(space.dimensions, space.longest_norm, centroids)


def _summarise_cells(combined: DataFrame, space: PivotSpace, k: int) -> CellSummary:
    """Collect cell statistics to the driver: two aggregates and ``k + 1`` data rows per pivot."""
    schema = "vec_id bigint, is_query boolean, cell bigint, distance double"
    assigned = map_batches(combined, _assign_cells, schema, space=space)
    counts, radii = np.zeros((2, 2, len(space.pivots)))
    cell_stats = assigned.groupBy("is_query", "cell").agg(
        F.count("*"), F.max("distance")
    )
    for is_query, cell, count, radius in cell_stats.collect():
        counts[int(is_query), cell], radii[int(is_query), cell] = count, radius
    nearest = top_per_group(
        assigned.where("NOT is_query"), ["cell"], ["distance"], k + 1
    ).toArrow()
    # Deduplicate by id so that at most one of any k + 1 rows is the query itself.
    _, unique_idx = np.unique(nearest["vec_id"].to_numpy(), return_index=True)
    cells, distances = (
        nearest[name].to_numpy()[unique_idx] for name in ("cell", "distance")
    )
    return CellSummary(counts[1], radii[1], counts[0], radii[0], cells, distances)


def _plan_routes(
    space: PivotSpace, summary: CellSummary, k: int, block_queries: int, shard_rows: int
) -> RoutingPlan:
    pivot_dists = _pairwise_distances(space.pivots, space.pivots)
    upper_bounds = (
        summary.query_radii[:, None]
        + pivot_dists[:, summary.inner_cells]
        + summary.inner_distances
    )
    knn_bounds = np.full(len(pivot_dists), np.inf)
    if upper_bounds.shape[1] > k:
        knn_bounds = np.partition(upper_bounds, k, axis=1)[:, k] + SLACK
    lower_bounds = pivot_dists - summary.query_radii[:, None] - summary.data_radii
    in_range = lower_bounds <= knn_bounds[:, None]

    groups, n_tasks = [], 0
    pending = np.flatnonzero(summary.query_counts)
    while len(pending):
        sorted_cells = pending[
            np.argsort(pivot_dists[pending[0], pending], kind="stable")
        ]
        fits_in_block = np.cumsum(summary.query_counts[sorted_cells]) <= block_queries
        cells, pending = np.split(sorted_cells, [max(fits_in_block.sum(), 1)])
        n_blocks = int(np.ceil(summary.query_counts[cells].sum() / block_queries))
        n_shards = int(
            summary.data_counts[in_range[cells].any(axis=0)].sum() // shard_rows + 1
        )
        groups.append(CellGroup(cells, n_tasks, n_blocks, n_shards))
        n_tasks += n_blocks * n_shards
    return RoutingPlan(space, pivot_dists, summary.query_radii, knn_bounds, groups)


def _assign_cells(batches: Batches, space: PivotSpace) -> Batches:
    for rows in iter_row_blocks(batches, ROWS_PER_PRODUCT):
        distances = space.pivot_distances(rows)
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "is_query": rows["is_query"],
                "cell": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }
        )


def _route_to_tasks(batches: Batches, routes: Broadcast) -> Batches:
    """Route each query to all shards of its block and each data row to its shard of all blocks."""
    plan: RoutingPlan = routes.value
    for rows in iter_row_blocks(batches, ROWS_PER_PRODUCT):
        is_query = rows["is_query"].to_numpy(zero_copy_only=False)
        distances = plan.space.pivot_distances(rows)
        cells = distances.argmin(axis=1)
        is_candidate = plan.matters(distances)
        salts = (mix(rows["vec_id"].to_numpy().view(np.uint64)) >> np.uint64(1)).astype(
            np.int64
        )
        for group in plan.groups:
            query_idx = np.flatnonzero(is_query & np.isin(cells, group.cells))
            tasks = salts[query_idx, None] % group.blocks * group.shards + np.arange(
                group.shards
            )
            yield from _replicate_rows(rows, query_idx, group.first_task + tasks)
            data_idx = np.flatnonzero(
                ~is_query & is_candidate[:, group.cells].any(axis=1)
            )
            tasks = (
                salts[data_idx, None] % group.shards
                + np.arange(group.blocks) * group.shards
            )
            yield from _replicate_rows(rows, data_idx, group.first_task + tasks)


def _replicate_rows(
    rows: pa.RecordBatch, indices: np.ndarray, tasks: np.ndarray
) -> Batches:
    """Yield each selected row once per task id in the corresponding row of ``tasks``."""
    indices = np.repeat(indices, tasks.shape[1])
    tasks = tasks.ravel()
    for start in range(0, len(tasks), ROWS_PER_PRODUCT):
        chunk = slice(start, start + ROWS_PER_PRODUCT)
        yield rows.take(indices[chunk]).add_column(0, "task", pa.array(tasks[chunk]))


def _search_neighbours(batches: Batches, k: int) -> Batches:
    """Find each task's local top k by buffering its queries and streaming its id-sorted data."""
    searches, current_task = [], None
    for (task, is_query), rows in iter_sorted_groups(batches, "task", "is_query"):
        blocks = iter_row_blocks(rows, ROWS_PER_PRODUCT)
        if is_query:
            searches, current_task = [
                _TopKSearch(queries, k) for queries in blocks
            ], task
        elif task == current_task:
            for data in blocks:
                for search in searches:
                    search.offer(data)
            yield from (search.found() for search in searches)


class _TopKSearch:
    """Running top-k results for a batch of queries that fits in one matrix multiplication."""

    EXCLUDED = np.iinfo(np.int64).min

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        self.k = k
        self.query_ids = queries["vec_id"].to_numpy()[:, None].copy()
        self.asked = _vectors_to_matrix(
            queries["vector"], queries["vector"].value_lengths().to_numpy().max()
        )
        self.scores = self.ids = np.empty((len(queries), 0), np.int64)

    def offer(self, data: pa.RecordBatch) -> None:
        scores = _exact_inner_products(
            self.asked, _vectors_to_matrix(data["vector"], self.asked.shape[1])
        )
        ids = np.broadcast_to(data["vec_id"].to_numpy(), scores.shape)
        scores[ids == self.query_ids] = self.EXCLUDED
        scores, ids = np.hstack([self.scores, scores]), np.hstack([self.ids, ids])
        is_top_k = _top_k_mask(scores, self.k)
        self.scores, self.ids = (
            x[is_top_k].reshape(len(scores), -1) for x in (scores, ids)
        )

    def found(self) -> pa.RecordBatch:
        is_valid = self.scores != self.EXCLUDED
        columns = np.broadcast_to(self.query_ids, is_valid.shape), self.ids, self.scores
        return pa.record_batch(
            [x[is_valid] for x in columns], ["query_id", "vec_id", "score"]
        )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest scores in each row, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products in doubles if every partial sum fits, else in big integers."""
    doubles = left.astype(float), right.astype(float)
    if np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in doubles]) < 2**52:
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    int_max = np.iinfo(np.int64).max
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-int_max, int_max)
        .astype(np.int64)
    )


def _vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``width``.

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    flat_idx = ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_idx] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    return np.sqrt(np.maximum(sq_norm_sums - 2 * points @ others.T, 0))
