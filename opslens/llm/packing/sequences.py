"""Assign each piece a sequence and an offset, and assemble the packed sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from opslens.functions.basics import floor_div
from opslens.llm.documents import row_hash, limit_arrow_batch_size
from opslens.llm.packing.plan import Placement, plan_sequences
from opslens.workspace import materialize

# Number of salt buckets per length. Each bucket's pieces are ranked independently.
NUM_SALTS = 4096


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``doc_id, piece, length`` rows, keeping other columns.

    Sequences are numbered from 0, and each is filled from offset 0 without gaps. Only the length
    histogram is collected to the driver, and only the resulting plan is broadcast. The rows are
    shuffled once, to rank them among pieces of the same length.

    Ties are broken by row hash, so the result is independent of partitioning. Duplicate rows are
    placed separately. A row whose length is null or outside 1 to ``capacity`` gets nulls. Empty
    input returns no rows, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    with limit_arrow_batch_size(pieces.sparkSession):
        materialized = materialize(pieces.drop("sequence_id", "offset"))
    salted = materialized.select(
        coalesce(col("length").cast("bigint"), lit(0)).alias("length"),
        pmod(xxhash64("doc_id", "piece"), lit(NUM_SALTS)).alias("salt"),
        struct("*").alias("row"),
    )
    histogram = (
        salted.where(col("length").between(1, capacity)).groupBy("length").count()
    )
    placements = plan_sequences(dict(histogram.collect()), capacity)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_counts = salted.groupBy("length", "salt").count()
    bucket_window = Window.partitionBy("length", "salt").orderBy(row_hash())
    ranked = salted.join(
        bucket_counts.withColumn("earlier", running_count - col("count")),
        ["length", "salt"],
    ).withColumn("rank", col("earlier") + row_number().over(bucket_window) - 1)

    join_condition = (col("length") == col("planned")) & col("rank").between(
        col("first_rank"), col("stop_rank") - 1
    )
    relative_rank = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    placed = ranked.join(
        broadcast(plan.withColumnRenamed("length", "planned")), join_condition, "left"
    )
    return placed.select(
        "row.*",
        (col("first_sequence") + floor_div(relative_rank, per_sequence)).alias(
            "sequence_id"
        ),
        (col("first_offset") + relative_rank % per_sequence * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences, keeping the document boundaries.

    Returns one ``sequence_id, token_ids, doc_ids, offsets`` row per sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    placed = packed.where(col("sequence_id").isNotNull())
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            "pieces.doc_id",
            "pieces.offset",
        )
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )
