"""Test graph traversals against pure-Python reference implementations."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from opslens import workspace
from opslens.operators import graphs
from tests.support import rows

EDGES_SCHEMA = "source int, target int"


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def breadth_first_search(edges, origins):
    visited = {node: (0, node) for node in origins}
    while frontier := [
        (t, visited[s]) for s, t in edges if s in visited and t not in visited
    ]:
        for node, (hops, origin) in sorted(frontier, reverse=True):
            visited[node] = (hops + 1, origin)
    return visited


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(700)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    resolved_df = graphs.resolve_chains(
        spark.createDataFrame(chain + cycles, "node int, target int")
    )
    expected = [(node, None, None) for node in range(-5, 0)]
    assert rows(resolved_df) == expected + [
        (node, 700, 700 - node) for node in range(700)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_nearest_origins(spark, seed):
    long_chain = [(node, node + 1) for node in range(100, 200)]
    unreachable_cycle = [(300, 301), (301, 300), (301, 5)]
    edges = [
        *random_edges(seed, 80, 110),
        (2, 100),
        *long_chain,
        (200, 7),
        *unreachable_cycle,
    ]
    origins = [0, 1, 2, 2, 999]
    nearest_df = graphs.find_nearest_origins(
        spark.createDataFrame(edges, EDGES_SCHEMA),
        spark.createDataFrame([(n,) for n in origins], "node int"),
    )
    assert rows(nearest_df) == sorted(
        (node, *nearest)
        for node, nearest in breadth_first_search(edges, origins).items()
    )


def test_deep_traversal_materializes_and_cleans_up_frontiers(spark, monkeypatch):
    rows_written = {}
    original_store = workspace._store

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        rows_written[path] = pq.read_table(path).num_rows
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    edges = [(node, node // 2 * 2 + step) for node in range(400) for step in (2, 3)]
    origins_df = spark.range(2).select(col("id").cast("int").alias("node"))
    nearest_df = graphs.find_nearest_origins(
        spark.createDataFrame(edges, EDGES_SCHEMA), origins_df
    )
    assert rows(nearest_df) == [
        (node, node // 2, int(node == 1)) for node in range(402)
    ]
    assert sum(rows_written.values()) < 5 * len(edges)
    assert sum(map(os.path.exists, rows_written)) <= 4


@pytest.mark.parametrize("seed", range(2))
def test_connected_components(spark, seed):
    path = random.Random(seed).sample(range(1_000, 1_200), 200)
    edges = random_edges(seed, 150, 90) + list(zip(path, path[1:], strict=False))
    undirected_edges = edges + [(target, source) for source, target in edges]
    root_by_node = {}
    for node in sorted({source for source, _ in undirected_edges}):
        if node not in root_by_node:
            root_by_node |= dict.fromkeys(
                breadth_first_search(undirected_edges, [node]), node
            )
    expected = sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )
    assert (
        rows(graphs.connected_components(spark.createDataFrame(edges, EDGES_SCHEMA)))
        == expected
    )
