"""Tests for ranks, running totals and medians against plain Python, with groups spanning partitions."""

import random
import statistics
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, desc, lit, rand

from opslens.functions.basics import scaled_ratio
from opslens.operators import ordering
from opslens.workspace import session_settings
from tests.support import LARGE_DATA_CONF, final_plan, sort_rows, rows

SCHEMA = "name string, value int"


@pytest.fixture(autouse=True)
def many_slices(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def pairs():
    rng = random.Random(1)
    names = ["hot"] * 30 + [None, "", *"abcdefgxyz"]
    return [(rng.choice(names), value) for value in rng.sample(range(-999, 999), 600)]


def create_sorted_slices(spark, pairs, *order_by):
    return ordering.sort_into_partitions(
        spark.createDataFrame(pairs, SCHEMA), *order_by
    )


def groups(pairs):
    return [
        (name, [value for _, value in group])
        for name, group in groupby(sort_rows(pairs), itemgetter(0))
    ]


def test_rows_are_numbered_globally(spark, pairs):
    numbered_df = ordering.number_rows(
        create_sorted_slices(spark, pairs, desc("value"))
    )
    values = sorted((value for _, value in pairs), reverse=True)
    assert rows(numbered_df, "row_no", "value") == list(enumerate(values, start=1))


def test_sections_and_their_rows_are_numbered(spark, pairs):
    sorted_df = create_sorted_slices(spark, pairs, "name", "value")
    expected = [
        (name, value, section_no, row_no)
        for section_no, (name, values) in enumerate(groups(pairs), start=1)
        for row_no, value in enumerate(values, start=1)
    ]
    assert rows(ordering.number_sections(sorted_df, ["name"])) == expected
    without_sections = [(name, value, row_no) for name, value, _, row_no in expected]
    assert rows(ordering.number_rows(sorted_df, ["name"])) == without_sections


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, pairs):
    numbered_df = ordering.number_rows(create_sorted_slices(spark, pairs, rand()))
    rows_before = rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(numbered_df) == rows_before
    assert "rangepartitioning" not in final_plan(numbered_df)


def test_running_total(spark, pairs):
    totals_df = ordering.running_total(
        create_sorted_slices(spark, pairs, "value"), "value"
    )
    values = sorted(value for _, value in pairs)
    expected = [
        (value, sum(values[:index]), sum(values)) for index, value in enumerate(values)
    ]
    assert rows(totals_df.drop("name")) == expected


def test_exact_medians_with_weights_and_duplicates(spark, pairs):
    weighted_rows = [(name, value % 37, 1 + value % 3) for name, value in pairs]
    df = spark.createDataFrame(weighted_rows, f"{SCHEMA}, n int")
    expanded_rows = [
        (name, value) for name, value, count in weighted_rows for _ in range(count)
    ]
    assert rows(ordering.exact_medians(df, ["name"], "value", "n")) == [
        (name, statistics.median(values), len(values))
        for name, values in groups(expanded_rows)
    ]


def test_top_per_group(spark, pairs):
    top_df = ordering.top_per_group(
        spark.createDataFrame(pairs, SCHEMA), ["name"], ["value"], 2
    )
    assert rows(top_df) == [
        (name, value, row_no)
        for name, values in groups(pairs)
        for row_no, value in enumerate(values[:2], start=1)
    ]


def test_running_total_resets_per_group(spark):
    numbers_df = spark.range(100).withColumn("is_large", col("id") >= 10)
    totals_df = ordering.running_total(
        ordering.sort_into_partitions(numbers_df, "id"), "id", ["is_large"]
    )
    id_groups = range(10), range(10, 100)
    assert rows(totals_df, "id", "earlier", "overall") == [
        (n, sum(range(group.start, n)), sum(group))
        for group in id_groups
        for n in group
    ]


def test_scaled_ratio_is_exact_across_int64_overflow_boundary(spark):
    numerators = [0, 7, 2**63 // 10**9 - 1, 2**63 // 10**9 + 1, 2**63 - 2]
    denominator = 2**63 - 1
    df = spark.createDataFrame(
        [(numerator,) for numerator in numerators], "part bigint"
    )
    ratios_df = df.select(scaled_ratio(col("part"), lit(denominator), 10**9))
    assert rows(ratios_df) == [
        (10**9 * numerator // denominator,) for numerator in numerators
    ]
