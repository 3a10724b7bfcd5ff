"""Profile an object store by size, age, folder, storage class, extension and month.

Objects are always aggregated before being joined to the bucket list, so a bucket that holds most
of the objects does not skew the join.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    trunc,
    when,
)

from opslens.functions.bands import (
    AGE_BANDS,
    SIZE_BANDS,
    age_band,
    bytes_to_gigabytes,
    size_band,
)
from opslens.functions.basics import fill_null
from opslens.functions.text import after_last, before
from opslens.functions.times import utc_date
from opslens.operators.joins import lookup_join

BUCKET_FACET = "bucket"
FACETS = ("root", "storage_class", "extension", "month")


def drop_folder_markers(objects: DataFrame) -> DataFrame:
    """Drop folder markers, the objects whose key ends in a slash."""
    return objects.where(~col("object_key").endswith("/"))


def filter_by_bucket(
    df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Filter by bucket name, allowing predicate pushdown. ``exclude`` takes precedence."""
    bucket_name = col("bucket_name")
    if include:
        df = df.where(bucket_name.isin(*include))
    return df.where(~bucket_name.isin(*exclude)) if exclude else df


def select_buckets(
    buckets: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct names in ``include`` (all known buckets if empty), minus ``exclude``."""
    if include:
        one_row = buckets.sparkSession.range(1, numPartitions=1)
        buckets = one_row.select(explode(lit(list(include))).alias("bucket_name"))
    return filter_by_bucket(buckets.select("bucket_name"), exclude=exclude).distinct()


def build_object_facts(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Derive the facets and bands of each file. A top-level file uses its own key as ``root``."""
    file_name = after_last("object_key", "/")
    suffix = concat(lit("."), after_last(file_name, "."))
    extension = when(file_name.contains("."), suffix).otherwise("")
    return drop_folder_markers(objects).select(
        "bucket_name",
        "object_key",
        "size_bytes",
        before("object_key", "/").alias("root"),
        fill_null("storage_class", "").alias("storage_class"),
        extension.alias("extension"),
        trunc(utc_date("last_modified"), "month").cast("string").alias("month"),
        size_band("size_bytes").alias("size_band"),
        age_band("last_modified", as_of).alias("age_band"),
    )


def aggregate_by_facet(
    facts: DataFrame, buckets: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Aggregate file counts, gigabytes and band counts per bucket, ``facet`` and ``facet_value``.

    The facts are scanned once. The ``bucket`` facet has one summary row per bucket, including empty
    buckets. ``age_counts`` is populated only for that facet; ``total_gb`` and ``size_counts`` only
    for ``bucket`` and ``root``.
    """
    is_bucket_facet = col("facet") == BUCKET_FACET
    has_sizes = col("facet").isin(BUCKET_FACET, "root")
    group_keys = ("bucket_name", "facet", "facet_value")
    unpivoted = (
        facts.withColumn(BUCKET_FACET, col("bucket_name"))
        .unpivot(
            ["bucket_name", "size_bytes", "size_band", "age_band"],
            list(facets),
            *group_keys[1:],
        )
        .withColumns(
            _null_unless(has_sizes, "size_band")
            | _null_unless(is_bucket_facet, "age_band")
        )
    )
    band_totals = _aggregate_totals(unpivoted, *group_keys, "size_band", "age_band")
    if BUCKET_FACET in facets:
        bucket_spine = buckets.select(
            "bucket_name", lit(BUCKET_FACET), "bucket_name"
        ).toDF(*group_keys)
        band_totals = band_totals.unionByName(
            bucket_spine, allowMissingColumns=True
        ).fillna(0)
    totals = (
        band_totals.groupBy(*group_keys)
        .agg(*_size_measures(), _band_counts("age_band", AGE_BANDS).alias("age_counts"))
        .withColumns(
            _null_unless(has_sizes, "total_gb", "size_counts")
            | _null_unless(is_bucket_facet, "age_counts")
        )
    )
    return lookup_join(totals, buckets, "bucket_name")


def build_bucket_profiles(facts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return totals and file counts by size and age band for each bucket, including empty ones."""
    return aggregate_by_facet(facts, buckets, [BUCKET_FACET]).drop(
        "facet", "facet_value"
    )


def object_size_histogram(facts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the file count, gigabytes and ``size_counts`` (smallest band first) per bucket."""
    return build_bucket_profiles(facts, buckets).drop("age_counts")


def object_age_histogram(facts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the file count and ``age_counts`` (newest band first) per bucket."""
    return build_bucket_profiles(facts, buckets).drop("total_gb", "size_counts")


def object_root_histogram(facts: DataFrame) -> DataFrame:
    """Return the file count, gigabytes and ``size_counts`` per bucket and top-level folder."""
    band_totals = _aggregate_totals(facts, "bucket_name", "root", "size_band")
    return band_totals.groupBy("bucket_name", "root").agg(*_size_measures())


def objects_by_storage_class(facts: DataFrame) -> DataFrame:
    """Count files, grouped and sorted by bucket and storage class."""
    return _count_files_by(facts, "storage_class")


def objects_by_extension(facts: DataFrame) -> DataFrame:
    """Count files, grouped and sorted by bucket and extension (empty if a file has none)."""
    return _count_files_by(facts, "extension")


def objects_by_month(facts: DataFrame) -> DataFrame:
    """Count files, grouped and sorted by bucket and last-modified month in UTC."""
    return _count_files_by(facts, "month")


def unpivot_profiles(profiles: DataFrame) -> DataFrame:
    """Unpivot bucket profiles to one row per bucket, ``measure`` and ``band``."""
    measures = ["size"] * len(SIZE_BANDS) + ["age"] * len(AGE_BANDS)
    bands = arrays_zip(
        lit(measures),
        lit([*SIZE_BANDS, *AGE_BANDS]),
        concat("size_counts", "age_counts"),
    )
    return profiles.withColumnRenamed("file_count", "total_files").select(
        "bucket_name",
        inline(bands).alias("measure", "band", "file_count"),
        "total_files",
        "total_gb",
    )


def _null_unless(condition: Column, *names: str) -> dict[str, Column]:
    return {name: when(condition, col(name)) for name in names}


def _aggregate_totals(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )


def _count_files_by(facts: DataFrame, facet: str) -> DataFrame:
    return (
        _aggregate_totals(facts, "bucket_name", facet)
        .drop("total_bytes")
        .orderBy("bucket_name", facet)
    )


def _size_measures() -> list[Column]:
    return [
        F.sum("file_count").alias("file_count"),
        bytes_to_gigabytes(F.sum("total_bytes")).cast("double").alias("total_gb"),
        _band_counts("size_band", SIZE_BANDS).alias("size_counts"),
    ]


def _band_counts(band_col: str, labels: Iterable[str]) -> Column:
    return array(
        *(expr(f"sum(if({band_col} = '{label}', file_count, 0))") for label in labels)
    )
