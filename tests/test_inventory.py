"""Tests for object store profiling and directory tree copies."""

import hashlib
from datetime import date

import pytest

from opslens.functions.bands import (
    AGE_BANDS,
    SIZE_BANDS,
    age_band,
    bytes_to_gigabytes,
    size_band,
)
from opslens.operators import inventory, storage_insights
from opslens.plans import tree_copy
from opslens.plans.inventory_report import write_object_report
from opslens.schemas import DATASET_SCHEMAS
from tests.support import report_records, report_text, rows, utc, write_log

NOW = utc("2024-03-31 12:00")


def file(
    key, size=1, bucket="b", storage_class="STANDARD", modified="2024-03-30", etag="e"
):
    return (bucket, key, size, storage_class, utc(modified), etag)


def create_listing_df(spark, *files):
    return spark.createDataFrame(files, DATASET_SCHEMAS["object_listing"])


def buckets(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "bucket_name string")


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(rows(df.select("value", expression)))


def test_size_bands_include_their_lower_bounds(spark):
    labels = list(SIZE_BANDS)
    bounds = [factor * 2**bits for bits in (10, 20, 30) for factor in (1, 10, 100)]
    expected = {0: "<1KB", 2**62: "100GB+"}
    for index, bound in enumerate(bounds):
        expected |= {bound - 1: labels[index], bound: labels[index + 1]}
    assert (
        evaluate_expression(spark, expected, "bigint", size_band("value")) == expected
    )


def test_age_band_cutoffs_roll_over_in_short_months(spark):
    cases = {
        "2030-01-01": "<1 month",
        "2024-03-02 12:00": "<1 month",
        "2024-03-02 11:59": "1-2 month",
        "2024-01-31 11:59": "2-3 month",
        "2023-10-01 12:00": "3-6 month",
        "2023-10-01 11:59": "6-9 month",
        "2023-07-01 11:59": "9-12 month",
        "2023-03-31 11:59": "1-2 year",
        "2021-03-31 12:00": "2-3 year",
        "2021-03-31 11:59": "3-4 year",
        "2019-03-31 12:00": "4-5 year",
        "1969-01-01": ">5 year",
    }
    expected = {utc(text): band for text, band in cases.items()}
    assert (
        evaluate_expression(spark, expected, "timestamp", age_band("value", NOW))
        == expected
    )


def test_bytes_to_gigabytes_rounds_half_to_even_at_any_size(spark):
    tie = 2**25
    expected = {
        0: "0.0000",
        tie: "0.0312",
        3 * tie: "0.0938",
        2**30 - 1: "1.0000",
        2**62 + tie + 1: "4294967296.0313",
    }
    assert (
        evaluate_expression(
            spark, expected, "bigint", bytes_to_gigabytes("value").cast("string")
        )
        == expected
    )


def test_extracts_root_folder_and_extension(spark):
    cases = {
        "a/b.tar.gz": ("a", ".gz"),
        "a.d/f": ("a.d", ""),
        "a/.env": ("a", ".env"),
        "/x.": ("", "."),
        "top.txt": ("top.txt", ".txt"),
    }
    facts_df = inventory.build_object_facts(
        create_listing_df(spark, *map(file, [*cases, "marker/"])), NOW
    )
    expected = sorted((key, *parts) for key, parts in cases.items())
    assert rows(facts_df, "object_key", "root", "extension") == expected


def test_select_buckets_prioritizes_exclusions_and_deduplicates(spark):
    buckets_df = buckets(spark, "a", "a", "b")
    assert rows(inventory.select_buckets(buckets_df, exclude=["B"])) == [("a",), ("b",)]
    assert rows(inventory.select_buckets(buckets_df, ["c", "c", "b"], ["b"])) == [
        ("c",)
    ]


def test_full_report_text(spark, tmp_path):
    objects_df = create_listing_df(
        spark, file("x,y/a", 2**25, "b%s", None), file("unlisted", bucket="other")
    )
    report = write_object_report(
        objects_df, buckets(spark, "empty", "b%s"), f"{tmp_path}/report", NOW
    )
    size_header = "Total number of files,Total size (GB)," + ",".join(SIZE_BANDS)
    assert report_text(tmp_path / "report") == (
        f"Repartition of file sizes by bucket name\nbucket name,{size_header}\n"
        "b%s,1,0.0312,0,0,0,0,0,1,0,0,0,0\nempty,0,0.0000,0,0,0,0,0,0,0,0,0,0\n\n"
        "Repartition of file ages by buckets\n"
        f"Bucket name,Total number of files,{','.join(AGE_BANDS)}\n"
        "b%s,1,1,0,0,0,0,0,0,0,0,0,0\nempty,0,0,0,0,0,0,0,0,0,0,0,0\n\n"
        "Repartition of file sizes by root folder for bucket b%s\n"
        f'root folder for bucket b%s,{size_header}\n"x,y",1,0.0312,0,0,0,0,0,1,0,0,0,0\n\n'
        "Repartition of files for bucket b%s by storage class\n"
        "Storage class,Number of files\n,1\n\n"
        "Repartition of files for bucket b%s by extension\nExtension,Number of files\n,1\n\n"
        "Repartition of files for bucket b%s by month\nMonth,Number of files\n2024-03-01,1\n\n"
    )
    written_records = [
        record for record in report_records(tmp_path / "report") if record
    ]
    assert [fields for _, _, fields in rows(report.records())] == written_records


def test_full_report_concatenates_summary_and_details(spark, tmp_path):
    objects_df = create_listing_df(
        spark, file("a/b"), file("c", bucket="a"), file("d", bucket="skipped")
    )
    for kind in ("summary", "details", "full"):
        buckets_df = buckets(spark, "a", "b", "empty", "skipped")
        write_object_report(
            objects_df, buckets_df, f"{tmp_path}/{kind}", NOW, kind, exclude=["skipped"]
        )
    full_text = report_text(tmp_path / "full")
    assert (
        report_text(tmp_path / "summary") + report_text(tmp_path / "details")
        == full_text
    )
    assert "skipped" not in full_text


def test_unknown_report_kind_raises_before_reading_input(tmp_path):
    with pytest.raises(ValueError, match="kind of report"):
        write_object_report(None, None, str(tmp_path), NOW, "brief")


def test_folder_aggregation_handles_repeated_and_leading_slashes(spark):
    objects_df = create_listing_df(
        spark, file("a//b", 1), file("/c", 2), file("top", 4), file("marker/", 8)
    )
    assert rows(
        storage_insights.aggregate_by_folder(objects_df).drop("bucket_name", "newest")
    ) == [
        ("", 0, 3, 1, 7),
        ("/", 1, 1, 1, 2),
        ("a/", 1, 1, 0, 1),
        ("a//", 2, 1, 1, 1),
    ]


def test_compare_replica_classifies_objects(spark):
    source_objects = [
        file(key) for key in ("lost", "resized", "unsure", "changed", "same")
    ]
    replica_objects = [
        file("resized", 2, "c", etag=None),
        file("unsure", 1, "c", etag=None),
        file("changed", 1, "c", etag="E"),
        file("same", 1, "c", "GLACIER"),
        file("stray", 1, "c"),
    ]
    diff_df = storage_insights.compare_replica(
        create_listing_df(spark, *source_objects, *replica_objects), "b", "c"
    )
    assert dict(rows(diff_df, "object_key", "verdict")) == {
        "lost": "missing",
        "resized": "mismatch",
        "unsure": "unverified",
        "changed": "mismatch",
        "same": "match",
        "stray": "extra",
    }


def test_constant_size_bucket_has_exactly_zero_slope(spark):
    objects_df = create_listing_df(
        spark,
        file("old", 2**60 + 1, modified="2022-03-31 23:59"),
        file("too new", 5, modified="2024-03-01"),
    )
    trend_df = storage_insights.fit_growth_trend(objects_df, date(2024, 2, 1))
    assert rows(trend_df) == [("b", 2**60 + 1, 0.0, float(2**60))]


def test_check_tree_detects_modified_and_missing_files(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "new" / "target"
    for name in ("a/_hidden", "a/not-really.gz", "b"):
        write_log(source / name, "text")
    write_log(source / "empty")
    assert tree_copy.copy_tree(spark, str(source), str(target)).intact

    (target / "b").write_text("changed")
    (target / "empty").unlink()
    verification = tree_copy.check_tree(spark, str(source), str(target))
    digest = hashlib.md5(b"text\n").hexdigest()
    assert not verification.intact
    assert rows(verification.verdicts, "rel_path", "target_md5", "verdict") == [
        ("a/_hidden", digest, "match"),
        ("a/not-really.gz", digest, "match"),
        ("b", hashlib.md5(b"changed").hexdigest(), "mismatch"),
        ("empty", None, "missing"),
    ]


def test_copy_tree_rejects_same_source_and_target(spark, tmp_path):
    write_log(tmp_path / "a", "text")
    with pytest.raises(ValueError, match="overlap"):
        tree_copy.copy_tree(spark, str(tmp_path), f"{tmp_path}/")
