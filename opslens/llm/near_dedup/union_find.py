"""Connected components: run union-find within each task, then merge trees that share nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from opslens.llm.arrays import Batches, map_batches
from opslens.operators.graphs import connected_components
from opslens.operators.joins import lookup_join
from opslens.workspace import ScratchSpace


def find_roots(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int
) -> DataFrame:
    """Return ``node, root`` for every endpoint of the materialized ``node, other`` edges.

    The root is the smallest node in the connected component.
    """
    n_tasks = edges.count() // edges_per_task + 1
    pairs = edges.select("node", "other").coalesce(n_tasks)
    schema = "node bigint, root bigint"
    forests = scratch.store(
        map_batches(pairs, _build_forests, schema, limit=edges_per_task)
    )
    if n_tasks == 1:
        return forests
    min_roots = scratch.store(forests.groupBy("node").agg(F.min("root").alias("tree")))
    root_edges = (
        forests.join(min_roots, "node").select("root", "tree").toDF("source", "target")
    )
    merged = lookup_join(
        min_roots, connected_components(root_edges).toDF("tree", "root"), "tree", "left"
    )
    return scratch.store(merged.select("node", coalesce("root", "tree").alias("root")))


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest member of each item's set. The unions in each pass are vectorized."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def _build_forests(batches: Batches, limit: int) -> Batches:
    buffered, n_edges = [], 0
    for batch in batches:
        buffered.append(batch)
        n_edges += len(batch)
        if n_edges >= limit:
            yield _build_forest(pa.concat_batches(buffered))
            buffered, n_edges = [], 0
    if n_edges:
        yield _build_forest(pa.concat_batches(buffered))


def _build_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = union_find(len(nodes), *endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
