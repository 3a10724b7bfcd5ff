"""Queries over an object store listing."""

from pyspark.sql import DataFrame, SparkSession

from opslens.functions.bands import AGE_BANDS, SIZE_BANDS
from opslens.functions.times import subtract_months
from opslens.operators import inventory, lifecycle, storage_insights
from opslens.plans.cleanup import age_objects
from opslens.plans.inventory_report import InventoryReport, write_object_report
from opslens.queries.inputs import SNAPSHOT_SECONDS, SNAPSHOT_TIME, items, read_items
from opslens.sources.datasets import read_dataset
from opslens.workspace import new_scratch_path

EXCLUDED_BUCKET = "scratch-space"
REPLICATED_BUCKET = "media-archive"
REPLICA_BUCKET = "media-archive-copy"

LIFECYCLE_RULES = """
    SELECT * FROM (VALUES
        (NULL, '', 90, 'STANDARD_IA'),
        ('media-archive', '', 365, 'GLACIER'),
        ('video-origin', 'v3/', 180, 'GLACIER'),
        ('access-logs', 'lb-', 365, 'DELETE')
    ) AS rules(bucket_name, key_prefix, min_age_days, target_class)
"""


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "object_listing")


def _read_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, "bucket").withColumnRenamed(
        "name", "bucket_name"
    )


def _run_inventory_report(
    spark: SparkSession, data_dir: str, kind: str
) -> InventoryReport:
    objects = _read_objects(spark, data_dir)
    buckets = _read_buckets(spark, data_dir)
    path = new_scratch_path(spark, "inventory")
    return write_object_report(
        objects, buckets, path, SNAPSHOT_TIME, kind, exclude=[EXCLUDED_BUCKET]
    )


_FILES = """(
    SELECT * REPLACE (make_timestamp(epoch_us(last_modified)) AS last_modified)
    FROM object_listing WHERE NOT ends_with(object_key, '/')
)"""


def _band_counts_sql(band_col: str, bands: dict[str, int]) -> str:
    return (
        "["
        + ", ".join(f"count(*) FILTER ({band_col} = '{label}')" for label in bands)
        + "]"
    )


_SCALED_BYTES = "coalesce(sum(size_bytes), 0) * 10000"
_SIZE_MEASURES = f"""
    count(object_key) AS file_count,
    ({_SCALED_BYTES} + (1 << 29) - 1 + {_SCALED_BYTES} // (1 << 30) % 2) // (1 << 30) / 10000
        AS total_gb,
    {_band_counts_sql("size_band", SIZE_BANDS)} AS size_counts
"""


def select_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets included in the inventory reports."""
    return inventory.select_buckets(
        _read_buckets(spark, data_dir), exclude=[EXCLUDED_BUCKET]
    )


SELECT_BUCKETS_SQL = f"""
    SELECT name AS bucket_name FROM {items("bucket")} WHERE name <> '{EXCLUDED_BUCKET}'
"""


def object_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file with its top-level folder, extension, month, and size and age bands."""
    return inventory.build_object_facts(_read_objects(spark, data_dir), SNAPSHOT_TIME)


OBJECT_FACTS_SQL = rf"""
    SELECT bucket_name, object_key, size_bytes, split_part(object_key, '/', 1) AS root,
        coalesce(storage_class, '') AS storage_class,
        regexp_extract(object_key, '\.[^./]*$') AS extension,
        strftime(last_modified, '%Y-%m-01') AS month,
        {list(SIZE_BANDS)}[len([b FOR b IN {list(SIZE_BANDS.values())} IF size_bytes >= b])]
            AS size_band,
        {list(AGE_BANDS)}[1 + len([m FOR m IN {list(AGE_BANDS.values())[1:]}
            IF last_modified < TIMESTAMP '2024-03-01 12:00:00' - to_months(m) + INTERVAL 30 DAY])]
            AS age_band
    FROM {_FILES}
"""

_BUCKET_FACTS = (
    f"({SELECT_BUCKETS_SQL}) LEFT JOIN ({OBJECT_FACTS_SQL}) USING (bucket_name)"
)


def object_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total size in GB and size histogram for each bucket."""
    facts = object_facts(spark, data_dir)
    buckets = select_buckets(spark, data_dir)
    return inventory.object_size_histogram(facts, buckets)


OBJECT_SIZE_HISTOGRAM_SQL = f"""
    SELECT bucket_name, {_SIZE_MEASURES} FROM {_BUCKET_FACTS} GROUP BY bucket_name
"""


def object_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by age band for each bucket."""
    facts = object_facts(spark, data_dir)
    buckets = select_buckets(spark, data_dir)
    return inventory.object_age_histogram(facts, buckets)


OBJECT_AGE_HISTOGRAM_SQL = f"""
    SELECT bucket_name, count(object_key) AS file_count,
        {_band_counts_sql("age_band", AGE_BANDS)} AS age_counts
    FROM {_BUCKET_FACTS} GROUP BY bucket_name
"""


def object_root_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total size in GB and size histogram for each top-level folder."""
    return inventory.object_root_histogram(object_facts(spark, data_dir))


OBJECT_ROOT_HISTOGRAM_SQL = f"""
    SELECT bucket_name, root, {_SIZE_MEASURES} FROM ({OBJECT_FACTS_SQL}) GROUP BY bucket_name, root
"""


def _file_counts_sql(facet: str) -> str:
    return f"""
        SELECT bucket_name, {facet}, count(*) AS file_count FROM ({OBJECT_FACTS_SQL}) GROUP BY ALL
    """


def objects_by_storage_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by bucket and storage class."""
    return inventory.objects_by_storage_class(object_facts(spark, data_dir))


OBJECTS_BY_STORAGE_CLASS_SQL = _file_counts_sql("storage_class")


def objects_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by bucket and extension."""
    return inventory.objects_by_extension(object_facts(spark, data_dir))


OBJECTS_BY_EXTENSION_SQL = _file_counts_sql("extension")


def objects_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by bucket and last-modified month."""
    return inventory.objects_by_month(object_facts(spark, data_dir))


OBJECTS_BY_MONTH_SQL = _file_counts_sql("month")


def object_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bucket's size and age profile as CSV and return one row per bucket and band."""
    return inventory.unpivot_profiles(
        _run_inventory_report(spark, data_dir, "summary").profiles()
    )


OBJECT_REPORT_SUMMARY_SQL = f"""
    SELECT bucket_name, if(i <= 10, 'size', 'age') AS measure,
        {[*SIZE_BANDS, *AGE_BANDS]}[i] AS band, (size_counts || age_counts)[i] AS file_count,
        sizes.file_count AS total_files, total_gb
    FROM (SELECT *, unnest(range(1, 22)) AS i FROM ({OBJECT_SIZE_HISTOGRAM_SQL})) AS sizes
    JOIN ({OBJECT_AGE_HISTOGRAM_SQL}) USING (bucket_name)
"""


def object_report_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each bucket's breakdown by folder, storage class, extension and month."""
    return _run_inventory_report(spark, data_dir, "details").details()


OBJECT_REPORT_DETAILS_SQL = f"""
    SELECT bucket_name, facet, root AS facet_value, file_count, total_gb, size_counts
    FROM (
        SELECT 'root' AS facet, * FROM ({OBJECT_ROOT_HISTOGRAM_SQL})
        UNION ALL SELECT 'storage_class', *, NULL, NULL FROM ({OBJECTS_BY_STORAGE_CLASS_SQL})
        UNION ALL SELECT 'extension', *, NULL, NULL FROM ({OBJECTS_BY_EXTENSION_SQL})
        UNION ALL SELECT 'month', *, NULL, NULL FROM ({OBJECTS_BY_MONTH_SQL})
    )
    WHERE bucket_name IN ({SELECT_BUCKETS_SQL})
"""


def object_report_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary and all details as one ordered CSV, and return its records."""
    return _run_inventory_report(spark, data_dir, "full").records()


OBJECT_REPORT_FULL_SQL = f"""
    WITH data_rows AS (
        SELECT NULL AS bucket, 1 AS part, 'file sizes by bucket name' AS title,
            ['bucket name', 'Total number of files', 'Total size (GB)']
                || {list(SIZE_BANDS)} AS header,
            [bucket_name, file_count::VARCHAR, printf('%.4f', total_gb)] || size_counts::VARCHAR[]
                AS fields
        FROM ({OBJECT_SIZE_HISTOGRAM_SQL})
        UNION ALL
        SELECT NULL, 2, 'file ages by buckets',
            ['Bucket name', 'Total number of files'] || {list(AGE_BANDS)},
            [bucket_name, file_count::VARCHAR] || age_counts::VARCHAR[]
        FROM ({OBJECT_AGE_HISTOGRAM_SQL})
        UNION ALL
        SELECT bucket_name, 0, 'file sizes by root folder for bucket ' || bucket_name,
            ['root folder for bucket ' || bucket_name, 'Total number of files', 'Total size (GB)']
                || {list(SIZE_BANDS)},
            [facet_value, file_count::VARCHAR, printf('%.4f', total_gb)] || size_counts::VARCHAR[]
        FROM ({OBJECT_REPORT_DETAILS_SQL}) WHERE facet = 'root'
        UNION ALL
        SELECT bucket_name, list_position(['storage_class', 'extension', 'month'], facet) AS part,
            'files for bucket ' || bucket_name || ' by ' || replace(facet, '_', ' '),
            [['Storage class', 'Extension', 'Month'][part], 'Number of files'],
            [facet_value, file_count::VARCHAR]
        FROM ({OBJECT_REPORT_DETAILS_SQL}) WHERE facet <> 'root'
    ), numbered AS (
        SELECT *, dense_rank() OVER (ORDER BY bucket NULLS FIRST, part) AS section_no,
            2 + row_number() OVER (PARTITION BY bucket, part ORDER BY fields[1]) AS row_no
        FROM data_rows
    )
    SELECT section_no, row_no, fields AS csv_fields FROM numbered
    UNION ALL SELECT section_no, 1, ['Repartition of ' || title] FROM numbered WHERE row_no = 3
    UNION ALL SELECT section_no, 2, header FROM numbered WHERE row_no = 3
"""


def object_folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes by bucket and folder, at every depth."""
    return storage_insights.aggregate_by_folder(_read_objects(spark, data_dir))


OBJECT_FOLDER_ROLLUP_SQL = f"""
    SELECT bucket_name, left(object_key, cut) AS folder,
        (len(string_split(folder, '/')) - 1)::INT AS folder_depth, count(*) AS file_count,
        count(*) FILTER (NOT contains(substr(object_key, cut + 1), '/')) AS direct_files,
        sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS newest
    FROM (SELECT *, unnest(range(length(object_key))) AS cut FROM {_FILES})
    WHERE cut = 0 OR object_key[cut] = '/'
    GROUP BY 1, 2
"""


def object_stale_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top-level folders containing files last modified over a year ago."""
    return storage_insights.find_stale_folders(
        _read_objects(spark, data_dir), subtract_months(SNAPSHOT_TIME, 12)
    )


OBJECT_STALE_FOLDERS_SQL = f"""
    SELECT bucket_name, split_part(object_key, '/', 1) AS root_folder, count(*) AS file_count,
        count(*) FILTER (is_old) AS old_files, sum(size_bytes) FILTER (is_old)::BIGINT AS old_bytes,
        sum(if(is_old AND storage_class = 'STANDARD', size_bytes, 0))::BIGINT AS old_standard_bytes,
        max(last_modified) AS newest, bool_and(is_old) AS abandoned
    FROM (SELECT *, last_modified < TIMESTAMP '2023-03-31 12:00:00' AS is_old FROM {_FILES})
    GROUP BY ALL HAVING bool_or(is_old)
"""


def object_replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a bucket with its replica and return the match status of each object key."""
    return storage_insights.compare_replica(
        _read_objects(spark, data_dir), REPLICATED_BUCKET, REPLICA_BUCKET
    )


OBJECT_REPLICA_DIFF_SQL = f"""
    SELECT object_key, a.size_bytes AS source_bytes, b.size_bytes AS target_bytes, CASE
        WHEN b.bucket_name IS NULL THEN 'missing' WHEN a.bucket_name IS NULL THEN 'extra'
        WHEN a.size_bytes <> b.size_bytes THEN 'mismatch'
        WHEN a.etag IS NULL OR b.etag IS NULL THEN 'unverified'
        WHEN a.etag <> b.etag THEN 'mismatch' ELSE 'match' END AS verdict
    FROM (FROM {_FILES} WHERE bucket_name = '{REPLICATED_BUCKET}') AS a
    FULL JOIN (FROM {_FILES} WHERE bucket_name = '{REPLICA_BUCKET}') AS b USING (object_key)
"""


def object_duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content and the bytes wasted by redundant copies."""
    return storage_insights.find_duplicate_content(_read_objects(spark, data_dir))


OBJECT_DUPLICATE_CONTENT_SQL = f"""
    SELECT etag, size_bytes, count(*) AS copies, count(DISTINCT bucket_name) AS bucket_count,
        size_bytes * (count(*) - 1) AS wasted_bytes,
        first(bucket_name ORDER BY last_modified, bucket_name) AS first_bucket,
        first(object_key ORDER BY last_modified, bucket_name, object_key) AS first_key
    FROM {_FILES} WHERE etag IS NOT NULL AND size_bytes > 0
    GROUP BY etag, size_bytes HAVING count(*) > 1
"""


def approx_object_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate file size quantiles for each bucket."""
    return storage_insights.approx_size_quantiles(_read_objects(spark, data_dir))


def object_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each bucket's growth over the last 24 full months and forecast its size a year ahead."""
    last_month = subtract_months(SNAPSHOT_TIME.replace(day=1), 1)
    return storage_insights.fit_growth_trend(_read_objects(spark, data_dir), last_month)


OBJECT_GROWTH_TREND_SQL = f"""
    SELECT bucket_name, max(size)::BIGINT AS latest_bytes,
        (24 * sum(k * size) - sum(k) * sum(size)) / (24 * sum(k * k) - sum(k) * sum(k))
            AS bytes_per_month,
        avg(size) + (36 - avg(k)) * bytes_per_month AS forecast_bytes
    FROM (
        SELECT bucket_name, k,
            sum(if(last_modified < DATE '2022-03-01' + to_months(k), size_bytes, 0)) AS size
        FROM (SELECT *, unnest(range(1, 25)) AS k FROM {_FILES}) GROUP BY ALL
    )
    GROUP BY ALL
"""


def object_lifecycle_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lifecycle plan of age-based storage class transitions and deletions."""
    rules = spark.sql(LIFECYCLE_RULES)
    output_dir = new_scratch_path(spark, "lifecycle")
    return age_objects(
        _read_objects(spark, data_dir), rules, output_dir, SNAPSHOT_TIME
    ).plan


OBJECT_LIFECYCLE_PLAN_SQL = f"""
    SELECT f.bucket_name, object_key, size_bytes, storage_class AS old_class,
        arg_max(target_class, coldness) AS target_class
    FROM {_FILES} f JOIN (
        SELECT *, list_position({list(lifecycle.TARGET_CLASSES)}, target_class) AS coldness
        FROM ({LIFECYCLE_RULES})
    ) r ON coalesce(r.bucket_name = f.bucket_name, true) AND starts_with(object_key, key_prefix)
        AND epoch_us(last_modified) <= ({SNAPSHOT_SECONDS} - 86400::BIGINT * min_age_days) * 1000000
    GROUP BY ALL
    HAVING max(coldness) = 5
        OR max(coldness) > list_position({list(lifecycle.TARGET_CLASSES)}, any_value(storage_class))
"""
