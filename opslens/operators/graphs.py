"""Iterative graph algorithms on DataFrames, with no limit on path length.

Each pass is checkpointed to shared storage, which keeps query plans short and survives executor
loss. Superseded checkpoints are deleted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from opslens.functions.basics import fill_null
from opslens.operators.joins import lookup_join
from opslens.workspace import ScratchSpace, materialize

JUMPS_PER_PASS = 3
HOPS_PER_PASS = 4
FRONTIERS_PER_MERGE = 4


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``node -> target`` links, one per node, to the terminal node of each chain.

    Returns ``node, target, hops``, with the last two null if the chain leads into a cycle. Pointer
    jumping multiplies the distance covered on each pass, so the number of passes is logarithmic in
    the length of the longest chain. If a pass resolves no new nodes, all remaining chains lead
    into cycles.
    """
    is_resolved = col("ended")
    state = links.select("node", "target", _steps(1), lit(False).alias("ended"))
    previous_resolved_count = 0
    with ScratchSpace() as scratch:
        while True:
            previous_state, active = state, state.where(~is_resolved)
            for _ in range(JUMPS_PER_PASS):
                active = _jump_pointers(active, state)
            state, (node_count, resolved_count) = scratch.store_measuring(
                state.where(is_resolved).unionByName(active),
                F.count("*"),
                count_if(is_resolved),
            )
            scratch.release(previous_state)
            if resolved_count in (node_count, previous_resolved_count):
                result_cols = (
                    when(is_resolved, col(name)).alias(name)
                    for name in ("target", "hops")
                )
                return scratch.keep(state).select("node", *result_cols)
            previous_resolved_count = resolved_count


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node, hops, origin`` for every node reachable from an origin.

    Edges are directed ``source -> target``, and ``origins`` must have a ``node`` column. Ties in
    distance are broken by the smallest origin.

    A node with in-degree 1 derives its result from its predecessor. Chains of such nodes are first
    contracted onto the nodes they start from (their *anchors*), so the search only visits origins
    and *junctions*, the nodes with multiple incoming edges.
    """
    origins = origins.select("node").distinct()
    non_loop_edges = edges.where(col("source") != col("target")).select(
        "source", col("target").alias("node")
    )
    in_edges = materialize(non_loop_edges.distinct().join(origins, "node", "left_anti"))
    chain_links = (
        in_edges.groupBy("node")
        .agg(F.min("source").alias("target"), F.count("*").alias("ways"))
        .where(col("ways") == 1)
    )
    chains = resolve_chains(chain_links).toDF("node", "anchor", "length")

    # An edge's source chain may be a cycle, which has a null anchor and never propagates a path.
    source_chains = chains.withColumnRenamed("node", "source").withColumn(
        "is_folded", lit(True)
    )
    anchor = when(col("is_folded"), col("anchor")).otherwise(col("source"))
    junction_in_edges = lookup_join(
        in_edges.join(chains, "node", "left_anti"), source_chains, "source", "left"
    )
    contracted_edges = junction_in_edges.withColumns(
        {"anchor": anchor, "length": fill_null("length", 0) + 1}
    )
    initial_paths = origins.select("node", _steps(0), col("node").alias("origin"))
    anchor_paths = _compute_shortest_paths(
        initial_paths, materialize(contracted_edges.select(*chains.columns))
    )
    return anchor_paths.unionByName(_expand_frontier(anchor_paths, chains))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected ``source, target`` edges, ignoring self-loops.

    A component is identified by its smallest node, which has no row of its own. Each pass links
    every node to its smallest neighbour and contracts the resulting trees. The number of nodes
    that still have an edge at least halves every two passes.
    """
    with ScratchSpace() as scratch:
        remaining_edges, edges_left, root_mappings = (
            scratch.store(_canonicalize_edges(edges)),
            True,
            [],
        )
        while edges_left:
            parents = (
                remaining_edges.groupBy("source")
                .agg(F.min("target"))
                .toDF("node", "target")
            )
            roots = resolve_chains(parents).select(
                "node", col("target").alias("component")
            )
            root_mappings.append(roots)
            previous_edges = remaining_edges
            contracted = _canonicalize_edges(
                _replace_with_roots(
                    _replace_with_roots(previous_edges, "source", roots),
                    "target",
                    roots,
                )
            )
            remaining_edges, (edges_left,) = scratch.store_measuring(
                contracted, F.count("*")
            )
            scratch.release(previous_edges)
    components, *later_mappings = root_mappings
    for mapping in later_mappings:
        components = _replace_with_roots(components, "component", mapping).unionByName(
            mapping
        )
    return components


def _steps(count: int) -> Column:
    return lit(count).cast("bigint").alias("hops")


def _jump_pointers(active: DataFrame, state: DataFrame) -> DataFrame:
    successors = state.toDF("target", "next_target", "next_hops", "next_ended")
    return lookup_join(active, successors, "target", "left").select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("hops") + fill_null("next_hops", 0)).alias("hops"),
        fill_null("next_ended", True).alias("ended"),
    )


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ``node, hops, origin`` along ``anchor -> node`` edges weighted by ``length``."""
    joined = lookup_join(edges, frontier.withColumnRenamed("node", "anchor"), "anchor")
    return joined.select("node", (col("hops") + col("length")).alias("hops"), "origin")


def _compute_shortest_paths(initial_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford, advancing several hops per pass and checkpointing only improved paths.

    Checkpoints of the same tier are periodically compacted to keep their number small.
    """
    with ScratchSpace() as scratch:
        latest = scratch.store(initial_paths.withColumn("is_open", lit(True)))
        checkpoints, num_passes, still_open = [], 0, True
        while still_open:
            checkpoints.append(latest)
            latest, (still_open,) = scratch.store_measuring(
                _find_shorter_paths(latest.where("is_open"), edges, checkpoints),
                count_if("is_open"),
            )
            num_passes = merge_counter = num_passes + 1
            while merge_counter % FRONTIERS_PER_MERGE == 0:
                to_merge, merge_counter = (
                    checkpoints[-FRONTIERS_PER_MERGE:],
                    merge_counter // FRONTIERS_PER_MERGE,
                )
                checkpoints[-FRONTIERS_PER_MERGE:] = [
                    scratch.store(_select_nearest_origin(to_merge))
                ]
                scratch.release(*to_merge)
        return materialize(
            _select_nearest_origin([*checkpoints, latest]).drop("is_open")
        )


def _find_shorter_paths(
    frontier: DataFrame, edges: DataFrame, checkpoints: list[DataFrame]
) -> DataFrame:
    """Return paths that improve on all known ones. Last-hop paths stay open for expansion."""
    candidates = []
    for hop in range(1, HOPS_PER_PASS + 1):
        is_open = lit(hop == HOPS_PER_PASS)
        frontier = _select_nearest_origin(
            [_expand_frontier(frontier, edges).withColumn("is_open", is_open)]
        )
        candidates.append(frontier)
    cost = struct("hops", "origin")
    known_costs = (
        reduce(DataFrame.unionByName, checkpoints)
        .select("node", cost)
        .toDF("known", "answer")
    )
    is_dominated = (col("node") == col("known")) & (cost >= col("answer"))
    return _select_nearest_origin(candidates).join(
        known_costs, is_dominated, "left_anti"
    )


def _select_nearest_origin(candidates: list[DataFrame]) -> DataFrame:
    shortest_path = F.min(struct("hops", "origin", "is_open")).alias("winner")
    by_node = reduce(DataFrame.unionByName, candidates).groupBy("node")
    return by_node.agg(shortest_path).select("node", "winner.*")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("source") != col("target"))
    return non_loop_edges.select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    ).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with the roots they were merged into."""
    joined = lookup_join(df, roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(*df.columns)
