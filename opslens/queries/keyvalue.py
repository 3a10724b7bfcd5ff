"""Queries on the record metadata of a key-value store."""

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import keyvalue
from opslens.plans.cleanup import expire_early
from opslens.plans.flat_reports import write_version_report
from opslens.queries.inputs import SNAPSHOT_TIME
from opslens.sources.datasets import read_dataset
from opslens.workspace import new_scratch_path

NAMESPACE, SET_NAME = "default", "test"

_IN_SET = f"kv_namespace = '{NAMESPACE}' AND set_name = '{SET_NAME}'"
_IN_SAMPLE = "('0x' || md5(record_key)[:8])::BIGINT % 100 < 10"
_RECORDS = """(
    SELECT * REPLACE (coalesce(set_name, '') AS set_name),
        (TIMESTAMP '2024-03-31 12:00:00' + to_seconds(ttl_seconds))::DATE AS expiry_day
    FROM kv_records
)"""


def _read_kv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "kv_records")


def kv_sample_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of one set."""
    return keyvalue.kv_sample_scan(
        _read_kv_records(spark, data_dir), NAMESPACE, SET_NAME, percent=10
    )


KV_SAMPLE_SCAN_SQL = f"SELECT * FROM kv_records WHERE {_IN_SET} AND {_IN_SAMPLE}"


def kv_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per set and generation."""
    return keyvalue.kv_by_generation(_read_kv_records(spark, data_dir))


KV_BY_GENERATION_SQL = f"""
    SELECT kv_namespace, set_name, generation, count(*) AS key_count FROM {_RECORDS} GROUP BY ALL
"""


def kv_by_expiry_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per set and expiry date."""
    return keyvalue.kv_by_expiry_day(_read_kv_records(spark, data_dir), SNAPSHOT_TIME)


KV_BY_EXPIRY_DAY_SQL = f"""
    SELECT kv_namespace, set_name, expiry_day, count(*) AS key_count FROM {_RECORDS} GROUP BY ALL
"""


def kv_version_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the generation and expiry histograms of every set as CSV, and return them."""
    return write_version_report(
        _read_kv_records(spark, data_dir),
        new_scratch_path(spark, "kv-report"),
        SNAPSHOT_TIME,
    )


KV_VERSION_STATISTICS_SQL = f"""
    SELECT kv_namespace, set_name, 'generation' AS report, generation::VARCHAR AS bin_label,
        key_count
    FROM ({KV_BY_GENERATION_SQL})
    UNION ALL
    SELECT kv_namespace, set_name, 'expiration', coalesce(expiry_day::VARCHAR, 'never'), key_count
    FROM ({KV_BY_EXPIRY_DAY_SQL})
"""


def approx_kv_generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each namespace's generation histogram from a 10% sample of its keys."""
    return keyvalue.approx_generation_counts(_read_kv_records(spark, data_dir))


APPROX_KV_GENERATION_COUNTS_SQL = f"""
    SELECT kv_namespace, generation, count(*) AS sampled, 10 * count(*) AS estimate
    FROM kv_records WHERE {_IN_SAMPLE} GROUP BY ALL
"""


def kv_expiry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records eligible for early expiry in each set."""
    return keyvalue.kv_expiry_counts(_read_kv_records(spark, data_dir))


KV_EXPIRY_COUNTS_SQL = f"""
    SELECT kv_namespace, set_name, count(*) AS scanned,
        count(*) FILTER (ttl_seconds < 864000) AS would_expire
    FROM {_RECORDS} GROUP BY ALL
"""


def kv_expire_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with early expiry applied to all sets. Nothing is written."""
    return keyvalue.kv_expire_soon(_read_kv_records(spark, data_dir))


def _expiry_sql(condition: str) -> str:
    return f"""
        SELECT * REPLACE (if(expired, 1, ttl_seconds) AS ttl_seconds)
        FROM (SELECT *, ({condition} AND ttl_seconds < 864000) IS TRUE AS expired FROM kv_records)
    """


KV_EXPIRE_SOON_SQL = _expiry_sql("true")


def kv_early_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire one set's records with a TTL under ten days, then write and return the snapshot."""
    output_path = new_scratch_path(spark, "kv-records")
    return expire_early(
        _read_kv_records(spark, data_dir), output_path, NAMESPACE, SET_NAME
    ).records


KV_EARLY_EXPIRY_SQL = _expiry_sql(_IN_SET)


def kv_keys_remaining_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys remaining in each set after each expiry date."""
    return keyvalue.keys_remaining_by_day(
        _read_kv_records(spark, data_dir), SNAPSHOT_TIME
    )


KV_KEYS_REMAINING_BY_DAY_SQL = f"""
    WITH days AS (
        SELECT kv_namespace, set_name, expiry_day, count(*) AS expiring
        FROM (
            FROM {_RECORDS} QUALIFY row_number() OVER (
                PARTITION BY kv_namespace, set_name, record_key
                ORDER BY generation DESC, ttl_seconds DESC NULLS FIRST
            ) = 1
        )
        GROUP BY ALL
    )
    SELECT *, (
        SELECT coalesce(sum(expiring), 0)::BIGINT FROM days AS later
        WHERE later.kv_namespace = days.kv_namespace AND later.set_name = days.set_name
            AND (later.expiry_day > days.expiry_day OR later.expiry_day IS NULL)
    ) AS remaining
    FROM days WHERE expiry_day IS NOT NULL
"""
