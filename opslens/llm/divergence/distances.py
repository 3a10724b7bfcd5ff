"""Pairwise L1 distances between the term shares of sources in the same language.

The data stays sparse: no rows are generated for terms missing from a source, or per source pair and
term. Sources are partitioned into blocks and terms into bands. For each tile (two blocks and one
band), a task builds a dense matrix, fills missing terms with the source's ``least_share``, and
emits one partial sum per pair. Matrix size is bounded for any number of sources and terms.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from opslens.functions.basics import floor_div
from opslens.llm.arrays import Batches, map_batches, iter_sorted_groups
from opslens.llm.documents import get_shuffle_partitions

SOURCES_PER_BLOCK = 128
TERMS_PER_BAND = 2048

_TILE = ["lang_key", "low", "high", "band"]


def compute_source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``lang, source, other, distance`` for each source pair, in both directions.

    ``groups`` has ``lang, source, source_no, n_sources, n_terms, least_share``. ``shares`` has the
    same columns, plus the ``digest`` and ``share`` of each term that the source uses.
    """
    n_bands = floor_div(col("n_terms"), TERMS_PER_BAND) + 1
    common_cols = "lang", "source_no", "n_sources"
    cells = shares.select(
        *common_cols, pmod("digest", n_bands).alias("band"), "digest", "share"
    )
    sources = groups.select(
        *common_cols,
        _explode_range(n_bands).alias("band"),
        col("least_share").alias("share"),
        "source"
    )
    block = floor_div(col("source_no"), SOURCES_PER_BLOCK)
    tiled = (
        cells.unionByName(sources, allowMissingColumns=True)
        .where(col("n_sources") > 1)
        .withColumn(
            "partner", _explode_range(ceil(col("n_sources") / SOURCES_PER_BLOCK))
        )
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .withColumn("lang_key", col("lang").cast("binary"))
        .select(*_TILE, "source_no", "digest", "share", "source")
        .repartition(get_shuffle_partitions(shares.sparkSession), *_TILE)
        .sortWithinPartitions(*reversed(_TILE))
    )
    schema = "lang binary, source string, other string, apart bigint, beyond bigint"
    pair_sums = (
        map_batches(
            tiled, _compute_tile_distances, schema, block_size=SOURCES_PER_BLOCK
        )
        .groupBy(col("lang").cast("string").alias("lang"), "source", "other", "apart")
        .agg(F.sum("beyond").alias("beyond"))
        .join(groups.select("lang", "source", "n_terms"), ["lang", "source"])
    )
    distance = (col("apart") * col("n_terms") + col("beyond")).alias("distance")
    forward_pair = struct("source", "other")
    reverse_pair = struct(col("other").alias("source"), col("source").alias("other"))
    return pair_sums.select("lang", inline(array(forward_pair, reverse_pair)), distance)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), count - 1))


def _compute_tile_distances(batches: Batches, block_size: int) -> Batches:
    """Yield a partial distance for each source pair in each tile.

    ``apart`` is the baseline difference for a term missing from both sources. ``beyond`` is the
    pair's L1 distance over the tile's terms, minus that baseline for each term.
    """
    for (lang, low, high, _), tile_batches in iter_sorted_groups(batches, *_TILE):
        tile = pa.concat_batches(list(tile_batches))
        sources = tile.filter(tile["digest"].is_null()).sort_by("source_no")
        cells = tile.filter(tile["digest"].is_valid())
        source_ids = sources["source_no"].to_numpy()
        min_shares = sources["share"].to_numpy()
        terms, col_idx = np.unique(cells["digest"].to_numpy(), return_inverse=True)
        matrix = np.repeat(min_shares[:, None], len(terms), axis=1)
        matrix[np.searchsorted(source_ids, cells["source_no"]), col_idx] = cells[
            "share"
        ].to_numpy()

        block_ids = source_ids // block_size
        is_pair = np.triu(np.outer(block_ids == low, block_ids == high), 1)
        l1_sums = [
            abs(matrix[is_pair[i]] - row).sum(axis=1) for i, row in enumerate(matrix)
        ]
        left, right = np.nonzero(is_pair)
        baseline = np.abs(min_shares[left] - min_shares[right])
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(left)),
                "source": sources["source"].take(left),
                "other": sources["source"].take(right),
                "apart": baseline,
                "beyond": np.concatenate(l1_sums) - baseline * len(terms),
            }
        )
