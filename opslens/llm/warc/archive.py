"""A deterministic, sharded WARC writer and the corresponding reader.

Records are sorted by URL and page id. Spark's range partitioner samples randomly, so shard
boundaries come from an exact running total of sizes instead, computed on the record keys alone.
Each shard is written by one task, which rolls over to a new file whenever the current one would
exceed the compressed size limit.

Each file is written under a temporary name and renamed when complete. Task retries are idempotent,
writing the same bytes to the same name, so executor loss is safe. The archive is committed when its
manifest is renamed into place, and it consists of the files listed there.
"""

import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from opslens.functions.basics import fill_null
from opslens.llm.arrays import Batches, map_batches, iter_row_blocks
from opslens.llm.documents import get_shuffle_partitions, staged_job
from opslens.llm.warc import records
from opslens.llm.warc.records import Capture, Record
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import running_total, sort_into_partitions
from opslens.sources import filesystem
from opslens.sources.file_tasks import resolve_uri
from opslens.workspace import materialize

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int64(),
        "records": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

HEADER_BYTES = 600
BATCH_BYTES = 8 * 2**20
ROWS_PER_STEP = 256

# Uncompressed bytes are split evenly across shards, within these bounds.
MIN_SHARD_BYTES, MAX_SHARD_BYTES = 2**18, 2**28

# Limits the broadcast of shard boundary keys. Beyond this count, shards get larger instead.
MAX_SHARDS = 2**19


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 10**9,
    shards: int = 64,
) -> None:
    """Write one record per ``page_id, url, html`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page id is
    written as a response, and the others as revisits of it. A file exceeds ``max_file_bytes`` only
    if a single record does. Fewer ``shards`` are used if they would be tiny, and more if one would
    exceed 256 MiB.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort first.
    Ties on id go to the larger URL. Each duplicate row gets its own record with a unique id. Empty
    input produces an empty manifest, and other columns are ignored. Raises ``FileExistsError`` if
    the path already contains a manifest.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds an archive")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.select(
        col("url").cast("binary"),
        col("page_id").cast("bigint"),
        fill_null("html", "").cast("binary").alias("payload"),
    )
    sha1 = unhex(F.sha1("payload"))
    sha256 = unhex(sha2("payload", 256))
    # SHA-1 collisions do occur in crawls, so deduplicate payloads by SHA-256.
    key = struct("url", "page_id", sha1.alias("sha1"), sha256.alias("sha256"))
    keyed_payloads = payloads.select(key.alias("key"), "payload")

    with staged_job(spark) as scratch:
        sizes = scratch.store(
            keyed_payloads.groupBy("key", F.length("payload").alias("size")).count()
        )
        shard_plan = scratch.store(_plan_shards(sizes, min_revisit_bytes, shards))
        sorted_rows = _partition_and_sort_by_shard(keyed_payloads, shard_plan, date)
        filesystem.make_folder(spark, path)
        manifest = map_batches(
            sorted_rows,
            _write_shards,
            from_arrow_schema(MANIFEST_SCHEMA).toDDL(),
            folder=filesystem.qualify_path(spark, path),
            date=date,
            max_file_bytes=max_file_bytes,
        )
        with filesystem.own_folder(spark, f"{path}/_manifest") as staging_path:
            manifest.write.parquet(staging_path)
            filesystem.rename(spark, staging_path, f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, shard, records, size_bytes, sha256`` for each file of a committed archive."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's response and revisit records, with the columns of :data:`RECORD_SCHEMA`.

    Revisits have a null payload. The read fails if a record does not match its digests, or if a
    file's size or record count differs from the manifest.
    """
    files = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    schema = from_arrow_schema(RECORD_SCHEMA).toDDL()
    return map_batches(
        files, _read_files, schema, folder=filesystem.qualify_path(spark, path)
    )


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive like :func:`read_archive`, dropping payloads and resolving revisits.

    ``payload_bytes`` is the size of the full payload. ``refers_to`` is the page id of the response
    that stores it, or null if the record is itself a response.
    """
    record_sizes = (
        read_archive(spark, path)
        .withColumn("own_bytes", F.length("payload"))
        .drop("payload")
    )
    metadata = materialize(record_sizes)
    is_response = col("record_type") == "response"
    originals = (
        metadata.where(is_response)
        .select("record_id", "page_id", "own_bytes")
        .toDF("refers_to_record", "refers_to", "full_bytes")
    )
    revisits = lookup_join(
        metadata.where(~is_response), originals, "refers_to_record", "left"
    )
    resolved = metadata.where(is_response).unionByName(
        revisits, allowMissingColumns=True
    )
    payload_bytes = coalesce("own_bytes", "full_bytes").cast("bigint")
    return resolved.withColumn("payload_bytes", payload_bytes).drop(
        "own_bytes", "full_bytes"
    )


def _plan_shards(sizes: DataFrame, min_revisit_bytes: int, shards: int) -> DataFrame:
    """Assign each key to a shard, returning ``key, size, original, shard``.

    For payloads large enough to deduplicate, ``original`` is the key of the record storing them.
    """
    with_digest = sizes.withColumn("sha256", col("key.sha256"))
    originals = (
        with_digest.where(col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max(struct("key.page_id", "key"))["key"].alias("original"))
    )
    payload_count = coalesce((col("original") == col("key")).cast("bigint"), "count")
    weighted_keys = lookup_join(with_digest, originals, "sha256", "left").select(
        "key",
        "size",
        "original",
        (payload_count * col("size") + col("count") * HEADER_BYTES).alias("weight"),
    )
    shard_size_sql = f"least(greatest(overall div {shards} + 1, {MIN_SHARD_BYTES}), {MAX_SHARD_BYTES})"
    shard_size_sql = f"greatest({shard_size_sql}, overall div {MAX_SHARDS} + 1)"
    return running_total(
        sort_into_partitions(weighted_keys, "key.url", "key"), "weight"
    ).select(
        "key", "size", "original", expr(f"earlier div {shard_size_sql}").alias("shard")
    )


def _partition_and_sort_by_shard(
    keyed_payloads: DataFrame, shard_plan: DataFrame, date: str
) -> DataFrame:
    """Partition by shard and sort by key, with each plan row before its pages' ``member`` rows.

    Pages are compressed before their only shuffle, and the sort co-locates them with their plan row.
    """
    spark = shard_plan.sparkSession
    first_keys = (
        shard_plan.groupBy("shard")
        .agg(F.min("key").alias("key"))
        .toArrow()
        .sort_by("shard")
    )
    schema = f"shard bigint, key {keyed_payloads.schema['key'].dataType.simpleString()}, member binary"
    bounds = spark.sparkContext.broadcast(first_keys.to_pydict())
    num_partitions = max(first_keys["shard"].to_pylist(), default=0) + 1
    return (
        map_batches(
            keyed_payloads, _compress_responses, schema, firsts=bounds, date=date
        )
        .unionByName(shard_plan, allowMissingColumns=True)
        .repartitionById(num_partitions, col("shard").cast("int"))
        .sortWithinPartitions("shard", "key", col("member").isNotNull())
    )


def _compress_responses(batches: Batches, firsts: Broadcast, date: str) -> Batches:
    def to_sort_key(key: dict) -> list[tuple]:
        return [(value is not None, value) for value in key.values()]

    bounds = list(map(to_sort_key, firsts.value["key"]))
    for block in iter_row_blocks(batches, ROWS_PER_STEP):
        shard_ids, members = [], []
        for row in block.to_pylist():
            shard_ids.append(
                firsts.value["shard"][bisect_right(bounds, to_sort_key(row["key"])) - 1]
            )
            members.append(
                records.response(
                    _capture_from_key(row["key"]), row["payload"], date
                ).compress()
            )
        yield pa.record_batch(
            {"shard": shard_ids, "key": block["key"], "member": members}
        )


def _write_shards(
    batches: Batches, folder: str, date: str, max_file_bytes: int
) -> Batches:
    rows = chain.from_iterable(
        block.to_pylist() for block in iter_row_blocks(batches, ROWS_PER_STEP)
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        file_members = _roll_files(
            _finalise_members(shard_rows, date), shard, date, max_file_bytes
        )
        for filename, members in groupby(file_members, itemgetter(0)):
            entry = _write_file(folder, filename, map(itemgetter(1), members))
            yield pa.RecordBatch.from_pylist(
                [entry | {"shard": shard}], MANIFEST_SCHEMA
            )


def _finalise_members(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield the precompressed responses, rebuilding the record for revisits and duplicate rows."""
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, size = itemgetter("original", "size")(next(key_rows))
        for copy_index, row in enumerate(key_rows):
            capture = _capture_from_key(key, copy_index)
            if original and (copy_index or original != key):
                yield records.revisit(
                    capture, _capture_from_key(original), size, date
                ).compress()
            elif copy_index:
                payload = Record.decompress(row["member"]).payload
                yield records.response(capture, payload, date).compress()
            else:
                yield row["member"]


def _roll_files(
    members: Iterable[bytes], shard: int, date: str, max_file_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(filename, member)`` pairs, starting each new file with a warcinfo record."""
    filename, file_count, size = "", 0, 0
    for member in members:
        if not file_count or size + len(member) > max_file_bytes:
            filename = f"pages-{shard:06}-{file_count:05}.warc.gz"
            warcinfo = records.build_warcinfo_record(filename, date).compress()
            file_count, size = file_count + 1, len(warcinfo)
            yield filename, warcinfo
        size += len(member)
        yield filename, member


def _write_file(folder: str, filename: str, members: Iterable[bytes]) -> dict:
    fs, base_path = resolve_uri(folder)
    temp_path = f"{base_path}/_{filename}.{uuid.uuid4().hex}.open"
    sha256, count = hashlib.sha256(), 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for member in members:
            stream.write(member)
            sha256.update(member)
            count += 1
        size = stream.tell()
    fs.move(temp_path, f"{base_path}/{filename}")
    return {
        "file": filename,
        "records": count,
        "size_bytes": size,
        "sha256": sha256.hexdigest(),
    }


def _read_files(batches: Batches, folder: str) -> Batches:
    rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_file(folder, entry):
            rows.append(row)
            buffered_bytes += HEADER_BYTES + len(row["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, base_path = resolve_uri(folder)
    filename, count, size = entry["file"], 0, 0
    try:
        with io.BufferedReader(
            fs.open_input_stream(f"{base_path}/{filename}", None), 2**20
        ) as stream:
            for offset, length, record in records.read_records(stream):
                count, size = count + 1, offset + length
                if record.fields["WARC-Type"] != "warcinfo":
                    yield {
                        "file": filename,
                        "offset": offset,
                        "length": length,
                    } | _record_to_row(record)
    except (ValueError, zlib.error) as error:
        raise OSError(f"cannot read {filename}: {error}") from error
    if (count, size) != (entry["records"], entry["size_bytes"]):
        raise OSError(f"cannot read {filename}: it does not match the manifest")


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": (
            int(fields[records.PAGE_ID_FIELD])
            if records.PAGE_ID_FIELD in fields
            else None
        ),
        "url": fields["WARC-Target-URI"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": records.digest_to_hex(fields["WARC-Payload-Digest"]),
        "payload": record.payload if fields["WARC-Type"] == "response" else None,
    }


def _capture_from_key(key: dict, copy_index: int = 0) -> Capture:
    return Capture(key["url"], key["page_id"], key["sha1"], copy_index)
