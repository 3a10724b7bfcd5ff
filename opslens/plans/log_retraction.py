"""Detect bad loads and delete their rows from a log table.

Rows have no primary key or source file column, and identical requests can be legitimate. A
*retraction* is therefore a multiset subtraction: a row listed twice is deleted twice, and any other
copies remain. Only the affected date partitions are read, and only files with deleted rows are
rewritten. Those files and a receipt are committed in a single entry of the table's journal, so a
retraction is applied exactly once.

Only rows that pass a Bloom filter of the retracted rows are counted and compared. The other rows of
a rewritten file are shuffled once, to the task that writes the replacement file.
"""

import re
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from opslens.operators.deliveries import find_redelivered_files
from opslens.operators.joins import lookup_join
from opslens.operators.lb_parsing import lb_parse
from opslens.operators.multisets import (
    allocate_in_order,
    compare_row_counts,
    repeat_rows,
)
from opslens.operators.ordering import iter_batches
from opslens.operators.sieve import build_bloom_filter, split_by_bloom_filter
from opslens.plans.table_upkeep import FILES_PER_READ, TieredLog
from opslens.schemas import LOG_DATE_COLUMNS
from opslens.sources import filesystem
from opslens.sources.listing import listed_path
from opslens.workspace import ScratchSpace

_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# A leading numeric hash speeds up sorting. Equality is still determined by the full row.
_ROW = ["_key_hash", "_key"]


def reconcile(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return daily counts of ``stored``, ``expected``, ``missing`` and ``surplus`` rows.

    Full rows are compared, so a missing load and a duplicate load do not cancel out.
    """
    count_diff = col("stored") - col("expected")
    return (
        compare_row_counts(stored_df, expected_df)
        .groupBy(*(f"row.{name}" for name in LOG_DATE_COLUMNS))
        .agg(
            F.sum("stored").alias("stored"),
            F.sum("expected").alias("expected"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus"),
        )
    )


def retract_redeliveries(log: TieredLog, name: str, lines: DataFrame) -> DataFrame:
    """Retract rows from redelivered load-balancer files. All ``lines`` must already be loaded."""
    redelivered = lookup_join(
        lines, find_redelivered_files(lines), "source_file", "left_semi"
    )
    return retract(log, name, lb_parse(redelivered))


def retract(
    log: TieredLog, name: str, rows: DataFrame, allow_absent: bool = False
) -> DataFrame:
    """Delete rows from both tiers and return ``requested, removed, files, digest`` per day.

    Rows are matched with null-safe equality on the given columns, which must include the date
    partition columns. Other table columns are preserved. If any row is missing from the table,
    nothing is changed unless ``allow_absent`` is set. Reusing a name is a no-op with the same rows
    and an error with different rows. No other retraction or maintenance may run on the table at the
    same time, but concurrent loads are safe. Replaced files remain in ``log.leftovers()``, so rows
    are physically deleted only when the table's owner removes those files.
    """
    if not _NAME.fullmatch(name) or not set(LOG_DATE_COLUMNS) <= set(rows.columns):
        raise ValueError(
            "a retraction needs a plain name, and rows that have their day"
        )
    spark = log.spark
    receipt_path = f"{log.live}/_retractions/{name}"
    log.recover()
    with ScratchSpace() as scratch, ExitStack() as stack:
        keyed_rows = _with_key(rows, struct(*rows.columns))
        key_counts = scratch.store(
            keyed_rows.groupBy(*_ROW).agg(count("*").alias("_wanted"))
        )
        requests = _compute_daily_digests(key_counts)
        if filesystem.exists(spark, receipt_path):
            receipt = spark.read.parquet(filesystem.without_glob(receipt_path))
            if (
                not compare_row_counts(receipt, requests)
                .where("stored <> expected")
                .isEmpty()
            ):
                raise ValueError(
                    f"other rows have been retracted under the name {name!r}"
                )
            return receipt

        files = log.data_files(scratch).join(
            requests, list(LOG_DATE_COLUMNS), "left_semi"
        )
        files = scratch.store(_rank_files_newest_first(files))
        bloom_filter = scratch.store(build_bloom_filter(key_counts, "_key_hash"))
        deletions = scratch.store(
            _allocate_deletions(files, key_counts, bloom_filter, scratch)
        )
        receipt, (missing_count,) = scratch.store_measuring(
            _summarize_retraction(requests, deletions),
            F.sum(col("requested") - col("removed")),
        )
        if missing_count and not allow_absent:
            raise LookupError(
                f"{log.live} and its archive lack {missing_count} of the rows of {name!r}"
            )

        def create_staging_dir(root: str) -> str:
            return stack.enter_context(
                filesystem.own_folder(spark, f"{root}/_upkeep/staged")
            )

        affected_files = scratch.store(
            files.join(deletions.select("_file").distinct(), "_file")
        )
        staging_dirs = []
        for root, file_count in affected_files.groupBy("root").count().collect():
            staging_dirs.append(create_staging_dir(root))
            tier_files = affected_files.where(col("root") == root)
            batches = iter_batches(
                tier_files, file_count, FILES_PER_READ, ["_path"], scratch
            )
            for batch_index, batch in enumerate(batches):
                _rewrite_files(
                    batch, deletions, bloom_filter, f"{staging_dirs[-1]}/{batch_index}"
                )
        receipt.write.parquet(staged_receipt := create_staging_dir(log.live))
        log.replace(
            affected_files, staging_dirs, scratch, {staged_receipt: receipt_path}
        )
    return spark.read.parquet(filesystem.without_glob(receipt_path))


def _compute_daily_digests(key_counts: DataFrame) -> DataFrame:
    """Return the row count and an order-independent digest for each day."""
    digest = xxhash64(to_json("_key", {"timeZone": "UTC"}), "_wanted")
    return key_counts.groupBy(*(f"_key.{name}" for name in LOG_DATE_COLUMNS)).agg(
        F.sum("_wanted").alias("requested"), bit_xor(digest).alias("digest")
    )


def _summarize_retraction(requests: DataFrame, deletions: DataFrame) -> DataFrame:
    daily_deletions = deletions.groupBy(
        *(f"_key.{name}" for name in LOG_DATE_COLUMNS)
    ).agg(F.sum("_lost").alias("removed"), count_distinct("_file").alias("files"))
    summary = requests.join(daily_deletions, list(LOG_DATE_COLUMNS), "left").fillna(
        0, ["removed", "files"]
    )
    return summary.select(*LOG_DATE_COLUMNS, "requested", "removed", "files", "digest")


def _rank_files_newest_first(files: DataFrame) -> DataFrame:
    """Add ``_path`` and a ``_file`` ID that increases with file age to a file listing."""
    with_paths = files.withColumn("_path", listed_path())
    newest_first = with_paths.orderBy(desc("last_modified"), desc("_path"))
    return newest_first.withColumn("_file", monotonically_increasing_id())


def _allocate_deletions(
    files: DataFrame, key_counts: DataFrame, sieve: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute how many copies of each ``_key`` to delete from each ``_file``.

    Deletions go to the newest files first. After a duplicate load, these are the files written by
    that load, so they are dropped entirely.
    """
    count_dfs = [
        key_counts.select(*_ROW)
        .limit(0)
        .withColumns({"_file": lit(0), "_held": lit(0)})
    ]
    for batch in iter_batches(files, files.count(), FILES_PER_READ, ["_path"], scratch):
        candidates, _ = split_by_bloom_filter(
            _with_file_and_key(_read_files(batch), batch, key_counts),
            "_key_hash",
            sieve,
        )
        batch_counts = candidates.groupBy(*_ROW, "_file").agg(count("*").alias("_held"))
        count_dfs.append(scratch.store(batch_counts))
    matched = reduce(DataFrame.unionByName, count_dfs).join(key_counts, _ROW)
    # Each key has at most one row per file in its date partition.
    delete_count = allocate_in_order("_held", "_wanted", _ROW, [col("_file")])
    return matched.select(*_ROW, "_file", delete_count.alias("_lost")).where(
        col("_lost") > 0
    )


def _read_files(files: DataFrame) -> DataFrame:
    """Read a bounded batch of Parquet files."""
    paths = [
        filesystem.without_glob(path) for (path,) in files.select("_path").collect()
    ]
    return files.sparkSession.read.option("mergeSchema", True).parquet(*paths)


def _with_key(rows: DataFrame, key: Column) -> DataFrame:
    return rows.withColumn("_key", key).withColumn("_key_hash", xxhash64("_key"))


def _with_file_and_key(
    stored_df: DataFrame, files: DataFrame, keyed_df: DataFrame
) -> DataFrame:
    """Add ``_file``, the date columns and a ``_key`` with the same schema as in ``keyed_df``."""
    with_paths = stored_df.withColumn("_path", filesystem.input_file_path()).drop(
        *LOG_DATE_COLUMNS
    )
    file_lookup = broadcast(files.select("_path", "_file", *LOG_DATE_COLUMNS))
    rows = with_paths.join(file_lookup, "_path", "left").drop("_path")
    key_fields = (
        (rows[field.name] if field.name in rows.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in keyed_df.schema["_key"].dataType
    )
    return _with_key(rows, struct(*key_fields))


def _subtract_deletions(rows: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the distinct rows per ``_file``, with their count after deletions in ``_held``."""
    join_keys = [*_ROW, "_file"]
    data_schema = rows.drop(*join_keys).schema
    key_types = {field.name: field.dataType for field in rows.schema["_key"].dataType}
    # Avoid shuffling a column twice when the key already contains it with the same type.
    extra_cols = [
        field.name
        for field in data_schema
        if key_types.get(field.name) != field.dataType
    ]
    cols_from_key = {
        name: col("_key")[name] for name in data_schema.names if name not in extra_cols
    }
    order_by = [col(name) for name in extra_cols]
    delete_count = (
        allocate_in_order("_held", "_lost", join_keys, order_by)
        if extra_cols
        else zeroifnull("_lost")
    )
    return (
        rows.groupBy(*join_keys, *extra_cols)
        .agg(count("*").alias("_held"))
        .join(deletions, join_keys, "left")
        .withColumns(cols_from_key | {"_held": col("_held") - delete_count})
        .select("_file", *data_schema.names, "_held")
    )


def _rewrite_files(
    files: DataFrame, deletions: DataFrame, sieve: DataFrame, staging_dir: str
) -> None:
    """Stage one replacement per file with its remaining rows, or none if no rows remain."""
    stored_df = _read_files(files)
    candidates, unaffected = split_by_bloom_filter(
        _with_file_and_key(stored_df, files, deletions), "_key_hash", sieve
    )
    batch_deletions = deletions.join(
        broadcast(files.select("_file")), "_file", "left_semi"
    )
    remaining_counts = (
        _subtract_deletions(candidates, batch_deletions)
        .unionByName(unaffected.drop(*_ROW).withColumn("_held", lit(1)))
        .withColumnRenamed("_file", "successor_of")
    )
    writer = repeat_rows(remaining_counts.repartition("successor_of"), "_held").write
    writer.partitionBy("successor_of", *LOG_DATE_COLUMNS).option(
        "maxRecordsPerFile", 0
    ).parquet(staging_dir)
    written_df = files.sparkSession.read.schema("_none int").parquet(
        filesystem.without_glob(staging_dir)
    )
    if (
        written_df.count()
        != stored_df.count() - batch_deletions.agg(F.sum("_lost")).first()[0]
    ):
        raise OSError(
            f"the files in {staging_dir} do not hold the rows that were to remain"
        )
