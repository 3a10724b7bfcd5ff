"""Group near duplicates without enumerating the pairs in an LSH bucket or capping bucket sizes.

1. Texts with identical shingle sets are deduplicated into one *node*, so copies add no more work.
2. Nodes that share a band get a candidate edge to the bucket's smallest node. These edges form
   *clusters*, and every candidate pair lies within one. Full shingle sets are computed only for
   clustered nodes.
3. Each cluster is verified in blocks. Most fit in one block. In the others, the nodes with the most
   band collisions are replicated to every block, which connects a group of near duplicates in
   linear time. Nodes left outside the largest component of such a cluster are its *stragglers*.
4. A cluster with many stragglers is mostly connected by boilerplate. It is split by prefix
   filtering, which loses no edges, since similar sets always share one of their rarest shingles.
   Step 3 is then repeated on the subclusters.
5. The remaining stragglers are compared with their candidates, tile by tile. The candidates are the
   whole cluster or, if that shuffles fewer sets, the nodes containing each of their rare shingles.
   Pages from one template are then compared only if they fill a slot with the same value. Groups
   whose nodes are all connected already are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from opslens.functions.basics import sum_where
from opslens.llm.arrays import map_batches
from opslens.llm.documents import ROW_KEY, id_key, staged_job, text_hash, text_or_empty
from opslens.llm.near_dedup.signatures import (
    SimilarityConfig,
    shingle_texts,
    sketch_texts,
)
from opslens.llm.near_dedup.union_find import find_roots
from opslens.llm.near_dedup.verification import verify
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import top_per_group
from opslens.workspace import ScratchSpace, materialize

HUBS = 3

# A node's weight is its shingle count plus NODE_OVERHEAD, capped at one eighth of a block.
NODE_OVERHEAD, LEAST_NODES_PER_BLOCK = 512, 8


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. These affect performance, never the result."""

    block_shingles: int = 2**17
    tile_shingles: int = 2**20
    links_per_task: int = 2**21


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    limits: TaskLimits | None = None,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, text_hash`` per row, using its full text.

    Words are delimited by ASCII whitespace, with A-Z lowercased. Each text is represented by its
    distinct shingles as 64-bit hashes; a text with too few words forms a single shingle. Two texts
    share an edge if their Jaccard similarity reaches the threshold. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked ``kept``.

    Null texts and texts without words match nothing. Duplicate rows get the same result. A
    component's id is null only if all its ids are null. A very long text is hashed in chunks and
    needs a few times its size in memory. Empty input gives empty output, and other columns are
    ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_hash(), text_or_empty())
    with staged_job(docs.sparkSession) as scratch:
        search = _NearDuplicateSearch(
            similarity or SimilarityConfig(), limits or TaskLimits(), scratch
        )
        sketches = search.sketch(texts)
        nodes = scratch.store(_deduplicate_shingle_sets(sketches))
        labelled_nodes = _with_component_labels(nodes, search.roots(nodes, texts))
        components = labelled_nodes.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        component_by_digest = lookup_join(labelled_nodes, components, "label").select(
            "set_digest", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        return materialize(
            lookup_join(sketches, component_by_digest, "set_digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """The stages of one search. ``members`` DataFrames hold ``node, cluster, weight, collisions``."""

    similarity: SimilarityConfig
    sizes: TaskLimits
    scratch: ScratchSpace

    def sketch(self, texts: DataFrame) -> DataFrame:
        columns = "n_shingles bigint, set_digest binary, bands array<bigint>"
        schema = f"doc_id bigint, text_hash bigint, {columns}"
        sketches = map_batches(texts, sketch_texts, schema, similarity=self.similarity)
        return self.scratch.store(sketches)

    def roots(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``node, root`` for the nodes that have a verified edge."""
        candidate_edges = self.scratch.store(
            _build_candidate_edges(nodes.select("node", explode("bands").alias("key")))
        )
        shingle_sets = self._full_sets(
            nodes.join(candidate_edges, "node", "left_semi"), texts
        )
        edges, roots, members, max_straggler_weight = self._block_pass(
            self._members(nodes, candidate_edges), shingle_sets
        )
        rare_shingles = None
        if max_straggler_weight > self.sizes.tile_shingles:
            rare_shingles = self._rare_shingles(members, shingle_sets)
            members = self._split(members, rare_shingles)
            edges, roots, members, max_straggler_weight = self._block_pass(
                members, shingle_sets, edges
            )
        if not max_straggler_weight:
            return roots
        tile_assignments = self._tile_seats(self._meetings(members, rare_shingles))
        tile_edges = self.scratch.store(
            verify(tile_assignments, shingle_sets, self.similarity)
        )
        return self._roots(edges.unionByName(tile_edges))

    def _block_pass(
        self,
        members: DataFrame,
        shingle_sets: DataFrame,
        known_edges: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame, DataFrame, int]:
        """Verify clusters block by block.

        Returns the edges and roots found so far, the members of unresolved clusters, and the
        maximum straggler weight of any cluster.
        """
        totals = members.groupBy("cluster").agg(F.sum("weight").alias("total"))
        members = self.scratch.store(lookup_join(members, totals, "cluster"))
        edges = self.scratch.store(
            verify(self._block_seats(members), shingle_sets, self.similarity)
        )
        if known_edges is not None:
            edges = edges.unionByName(known_edges)
        roots = self._roots(edges)

        multi_block_members = _with_component_labels(
            members.where(col("total") > self.sizes.block_shingles), roots
        )
        components = multi_block_members.groupBy("cluster", "label").agg(
            F.sum("weight").alias("weight")
        )
        largest = components.groupBy("cluster").agg(
            F.max(struct("weight", "label")).alias("main")
        )
        unresolved, (max_straggler_weight,) = self.scratch.store_measuring(
            lookup_join(multi_block_members, largest, "cluster")
            .withColumn("straggling", col("total") - col("main.weight"))
            .where(col("straggling") > 0),
            F.max("straggling"),
        )
        return edges, roots, unresolved, max_straggler_weight or 0

    def _roots(self, edges: DataFrame) -> DataFrame:
        return find_roots(edges, self.scratch, self.sizes.links_per_task)

    def _full_sets(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        node_keys = self.scratch.store(
            nodes.select(id_key(), "text_hash", "node", "bands")
        )
        matched = (
            texts.select("*", id_key()).join(node_keys, ROW_KEY).dropDuplicates(ROW_KEY)
        )
        node_texts = matched.select("node", "bands", "text")
        schema = "node bigint, bands array<bigint>, shingles array<bigint>"
        shingle_sets = map_batches(
            node_texts, shingle_texts, schema, similarity=self.similarity
        )
        return self.scratch.store(shingle_sets)

    def _members(self, nodes: DataFrame, candidate_edges: DataFrame) -> DataFrame:
        max_weight = lit(max(self.sizes.block_shingles // LEAST_NODES_PER_BLOCK, 1))
        weight = least(col("n_shingles") + NODE_OVERHEAD, max_weight).alias("weight")
        return (
            candidate_edges.groupBy("node")
            .agg(F.sum("collisions").alias("collisions"))
            .join(
                self._roots(candidate_edges).withColumnRenamed("root", "cluster"),
                "node",
            )
            .join(nodes.select("node", weight), "node")
        )

    def _is_large(self) -> Column:
        return col("straggling") > self.sizes.tile_shingles

    def _rare_shingles(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the prefix filter index ``node, key, is_probe`` for large clusters.

        Any two similar nodes share a key that is a probe for at least one of them.
        """
        node_shingles = shingle_sets.join(
            members.where(self._is_large()), "node", "left_semi"
        ).select("node", F.size("shingles").cast("bigint").alias("size"), "shingles")
        node_shingles = node_shingles.select(
            "node", "size", explode("shingles").alias("key")
        )
        shared_shingles = node_shingles.groupBy("key").count().where(col("count") > 1)
        # A match shares at least threshold x size shingles, so skipping fewer still leaves one.
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "key")
        numerator, denominator = self.similarity.ratio.as_integer_ratio()
        rank, size = col("place"), col("size")
        # The smaller set of a pair has a tighter overlap bound: 2 x threshold / (1 + threshold).
        is_probe = rank * (denominator + numerator) >= size * 2 * numerator
        return self.scratch.store(
            lookup_join(node_shingles, shared_shingles, "key")
            .withColumn("place", row_number().over(frequency_window).cast("bigint"))
            .where(rank * denominator >= size * numerator)
            .select("node", "key", is_probe.alias("is_probe"))
        )

    def _split(self, members: DataFrame, rare_shingles: DataFrame) -> DataFrame:
        """Split clusters whose stragglers exceed one tile, dropping nodes left without candidates."""
        candidate_edges = self.scratch.store(_build_candidate_edges(rare_shingles))
        clusters = self._roots(candidate_edges).withColumnRenamed("root", "cluster")
        reclustered = members.drop("cluster").join(clusters, "node")
        all_members = members.where(~self._is_large()).unionByName(reclustered)
        return all_members.select("node", "cluster", "weight", "collisions")

    def _block_seats(self, members: DataFrame) -> DataFrame:
        n_blocks = ceil(col("total") / self.sizes.block_shingles)
        by_collisions = [desc("collisions"), "node"]
        hubs = top_per_group(
            members.where(n_blocks > 1), ["cluster"], by_collisions, HUBS
        )
        columns = (
            "node",
            "cluster",
            col("node").alias("label"),
            lit(True).alias("is_probe"),
        )
        return members.select(
            *columns, array(_node_hash_bucket(n_blocks)).alias("parts")
        ).unionByName(hubs.select(*columns, _index_range(n_blocks).alias("parts")))

    def _meetings(
        self, members: DataFrame, rare_shingles: DataFrame | None
    ) -> DataFrame:
        """Build comparison groups, keyed by ``cluster``, whose probes are compared with all nodes.

        ``probing`` is the weight of a group's probes, and ``total`` the weight of all its nodes.
        """
        columns = "node", "cluster", "label", "is_probe", "probing", "total"
        by_cluster = members.withColumns(
            {
                "is_probe": col("label") != col("main.label"),
                "probing": col("straggling"),
            }
        )
        if rare_shingles is None:
            return by_cluster.select(*columns)

        large_clusters = by_cluster.where(self._is_large()).withColumn(
            "as_whole", self._moved()
        )
        postings = rare_shingles.join(
            large_clusters.select("node", "cluster", "label", "weight", "as_whole"),
            "node",
        )
        groups = self.scratch.store(
            postings.groupBy("cluster", "as_whole", "key")
            .agg(
                sum_where(col("is_probe"), "weight").alias("probing"),
                F.sum("weight").alias("total"),
                (F.min("label") < F.max("label")).alias("is_divided"),
                bit_xor(xxhash64("node")).alias("roll"),
            )
            .where("is_divided AND probing > 0")
            # Shingles with identical posting lists, e.g. those around one word, need only one group.
            # The largest key ranks as the rarest in every node, so its probes cover all the others.
            .groupBy("cluster", "as_whole", "total", "roll")
            .agg(F.max("key").alias("key"), F.max("probing").alias("probing"))
        )
        is_cheaper = (F.sum(self._moved()) < F.max("as_whole")).alias("is_cheaper")
        strategies = self.scratch.store(groups.groupBy("cluster").agg(is_cheaper))
        selected_groups = lookup_join(
            groups, strategies.where("is_cheaper"), "cluster", "left_semi"
        )
        by_shingle = lookup_join(
            postings, selected_groups.select("key", "probing", "total"), "key"
        )
        # A large cluster with no shingle groups has no edges left to find.
        unsplit = lookup_join(by_cluster, strategies, "cluster", "left").where(
            ~self._is_large() | ~col("is_cheaper")
        )
        return unsplit.select(*columns).union(
            by_shingle.select("node", "key", *columns[2:])
        )

    def _grid(self) -> tuple[Column, Column]:
        """Return a group's tile grid shape. Probes are hashed to rows, and all nodes to columns."""
        tile_size = self.sizes.tile_shingles
        return ceil(col("probing") / tile_size), ceil(col("total") / tile_size)

    def _moved(self) -> Column:
        n_rows, n_cols = self._grid()
        tiled_cost = col("probing") * n_cols.cast("double") + col(
            "total"
        ) * n_rows.cast("double")
        return when(n_cols == 1, col("total")).otherwise(tiled_cost)

    def _tile_seats(self, comparison_groups: DataFrame) -> DataFrame:
        n_rows, n_cols = self._grid()
        row_tiles = transform(
            _index_range(n_cols),
            lambda column: _node_hash_bucket(n_rows) * n_cols + column,
        )
        column_tiles = transform(
            _index_range(n_rows), lambda row: row * n_cols + _node_hash_bucket(n_cols)
        )

        def assign_tiles(condition: Column, is_probe: bool, tiles: Column) -> DataFrame:
            assignment = {"is_probe": lit(is_probe), "parts": tiles}
            return (
                comparison_groups.where(condition)
                .withColumns(assignment)
                .drop("probing", "total")
            )

        probes = assign_tiles(col("is_probe"), True, row_tiles)
        return probes.union(
            assign_tiles(~col("is_probe") | (n_cols > 1), False, column_tiles)
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per non-empty set, with its first row. Node ids are stable only once stored."""
    first_row = struct(
        col("doc_id").isNull(), "doc_id", "text_hash", "n_shingles", "bands"
    )
    return (
        sketches.where(col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(F.min(first_row).alias("first"))
        .select(
            "set_digest",
            "first.doc_id",
            "first.text_hash",
            "first.n_shingles",
            "first.bands",
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_candidate_edges(node_keys: DataFrame) -> DataFrame:
    """Return ``node, other, collisions`` edges from each node to the smallest in each of its buckets."""
    buckets = node_keys.groupBy("key").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    edges = lookup_join(node_keys, buckets.where(col("size") > 1), "key")
    return edges.groupBy("node", "other").agg(F.sum("size").alias("collisions"))


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


def _node_hash_bucket(count: Column) -> Column:
    return pmod(xxhash64("node"), count)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)
