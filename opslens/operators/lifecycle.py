"""Age-based lifecycle rules that transition inventory objects to colder storage or delete them.

A *rule* is a row of ``bucket_name, key_prefix, min_age_days, target_class``, where a null bucket
matches any bucket. Object keys are truncated to each prefix length used by the rules and matched
with an equi-join, so cost scales with the number of distinct lengths, not the number of rules.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    nullifzero,
    struct,
    to_json,
    unix_micros,
    when,
)

from opslens.functions.basics import floor_div, fill_null
from opslens.functions.times import DAY, MICROS_PER_SECOND, timestamp_literal
from opslens.operators.inventory import drop_folder_markers
from opslens.operators.joins import lookup_join

RULE_SCHEMA = (
    "bucket_name string, key_prefix string, min_age_days bigint, target_class string"
)

DELETE = "DELETE"

# Storage classes ordered from warmest to coldest, followed by deletion.
TARGET_CLASSES = ("STANDARD", "REDUCED_REDUNDANCY", "STANDARD_IA", "GLACIER", DELETE)

_OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]


def build_lifecycle_plan(
    objects: DataFrame, rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``bucket_name, object_key, size_bytes, old_class, target_class`` for files to change.

    A file's target is the coldest among its matching rules. Deletion always applies; a transition
    applies only to files in a known, warmer class. Raises ``ValueError`` if a rule has an unknown
    target or a null or negative minimum age.
    """
    is_valid = _storage_tier_rank("target_class").isNotNull() & (
        col("min_age_days") >= 0
    )
    if invalid := rules.where(~fill_null(is_valid, False)).first():
        raise ValueError(
            f"a rule needs an age and one of the targets {TARGET_CLASSES}: {invalid}"
        )
    bucket = col("bucket_name")
    prefix = fill_null("key_prefix", "")
    prefix_spec = struct(
        bucket.isNull().alias("anywhere"), length(prefix).alias("length")
    )
    specs_json = rules.agg(to_json(collect_set(prefix_spec))).first()[0]

    min_ages = (
        F.min(when(col("target_class") == t, col("min_age_days")))
        for t in TARGET_CLASSES
    )
    scopes = rules.groupBy(_scope_join_key(bucket, prefix)).agg(
        array(*min_ages).alias("ages")
    )
    prefix_specs = from_json(
        lit(specs_json), "array<struct<anywhere: boolean, length: int>>"
    )
    candidates = (
        drop_folder_markers(objects)
        .select(
            *_OBJECT_KEY_COLUMNS,
            "size_bytes",
            "storage_class",
            "last_modified",
            inline(prefix_specs),
        )
        .select(
            "*",
            _scope_join_key(
                when(~col("anywhere"), bucket), left("object_key", "length")
            ),
        )
    )

    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("last_modified")
    age_days = floor_div(age_micros, DAY * MICROS_PER_SECOND)
    target_rank = greatest(
        *(when(age_days >= col("ages")[n], n + 1) for n in range(len(TARGET_CLASSES)))
    )
    return (
        lookup_join(candidates, scopes, "scope")
        .where(
            (target_rank == len(TARGET_CLASSES))
            | (target_rank > _storage_tier_rank("storage_class"))
        )
        .groupBy(
            *_OBJECT_KEY_COLUMNS, "size_bytes", col("storage_class").alias("old_class")
        )
        .agg(
            element_at(lit(list(TARGET_CLASSES)), F.max(target_rank)).alias(
                "target_class"
            )
        )
    )


def apply_lifecycle(objects: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan's deletions and storage class changes. Replanning then yields an empty plan."""
    joined = objects.join(
        plan.select(*_OBJECT_KEY_COLUMNS, "target_class"), _OBJECT_KEY_COLUMNS, "left"
    )
    return (
        joined.where(~col("target_class").eqNullSafe(DELETE))
        .withColumn("storage_class", coalesce("target_class", "storage_class"))
        .select(*objects.columns)
    )


def summarize_lifecycle_plan(plan: DataFrame) -> DataFrame:
    """Return a plan's file count and total bytes per bucket and target class."""
    return plan.groupBy("bucket_name", "target_class").agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )


def _storage_tier_rank(class_col: str) -> Column:
    """Return the 1-based position of a class in ``TARGET_CLASSES``, or null if it is unknown."""
    return nullifzero(array_position(lit(list(TARGET_CLASSES)), col(class_col)))


def _scope_join_key(bucket: Column, prefix: Column) -> Column:
    """Build a null-safe struct join key, so that null (wildcard) buckets match each other."""
    return struct(bucket.alias("bucket"), prefix.alias("prefix")).alias("scope")
