"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from opslens.operators.joins import lookup_join
from opslens.queries import named_queries
from opslens.workspace import session_settings
from tests.support import LARGE_DATA_CONF, final_plan, rows

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_plan(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return final_plan(QUERIES[name](spark, sample_dir))

    return get_plan


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("lb_top_path_status", r"RLIKE\(line"),
        ("lb_client_sessions", r"split\(line"),
        ("cdn_by_bitrate", r"split\(regexp_replace"),
        ("capture_requests", r"unbase64\("),
        ("open_security_groups", r"from_json\(StructField"),
    ],
)
def test_text_is_parsed_once(plan_of, name, costly):
    assert len(re.findall(costly, plan_of(name))) == 1


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("lb_by_path", "ReadSchema: struct<uri:string>"),
        ("lb_top_path_status", "ReadSchema: struct<line:string>"),
        ("classify_row_keys", "ReadSchema: struct<row_key:string>"),
        ("density_by_dimension", "GreaterThanOrEqual(ts,"),
        ("instance_tags", "EqualTo(doc_kind,instance)"),
        ("kv_sample_scan", "EqualNullSafe(set_name,test)"),
        ("object_replica_diff", "EqualTo(bucket_name,media-archive-copy)"),
        ("lb_top_ips", "TakeOrderedAndProject"),
        ("lb_top_paths_per_domain_day", "10, Partial"),
    ],
)
def test_column_pruning_and_pushdown(plan_of, name, expected):
    assert expected in plan_of(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("purge_rows", 0),
        ("kv_expire_soon", 0),
        ("cells_scan", 1),
        ("object_growth_trend", 1),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id") % 1_000).alias("key")
    facts_df = spark.range(100_000, numPartitions=4).select(skewed_key, "id")
    lookup_df = spark.range(2_000).groupBy((col("id") % 1_000).alias("key")).count()
    totals_df = (
        lookup_join(facts_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )
    with session_settings(spark, LARGE_DATA_CONF | skew_conf):
        assert "skew=true" in final_plan(totals_df)
    assert rows(totals_df)[0] == (0, 2 * 90_100, 99_999)
