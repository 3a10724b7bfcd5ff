"""Tests for aggregations and audits on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from opslens.operators import (
    cdn_insights,
    cdn_reports,
    cells,
    deliveries,
    firewall,
    fleet,
    inventory,
    keyvalue,
    lb_health,
    lb_reports,
    lb_routes,
    storage_insights,
)
from opslens.operators.cdn_parsing import cdn_requests
from opslens.operators.lb_parsing import lb_requests
from opslens.schemas import CDN_LOG_SCHEMA, CELLS_SCHEMA, DATASET_SCHEMAS, LB_LOG_SCHEMA
from tests.support import (
    cdn_line,
    collect_in_order,
    lb_line,
    lb_row,
    create_lines_df,
    rows,
    utc,
)
from tests.test_audits import OPEN_RULE, items

OLD = utc("2020-01-31 23:59")
NEW = utc("2024-03-01")


def host(instance_id, state="running", **fields):
    return {"instance_id": instance_id, "zone": "z", "state": state, **fields}


@pytest.fixture
def objects(spark):
    listing = [
        ("b", "v4/show/1.ts", 10, "STANDARD", NEW, "same"),
        ("b", "v4/cold/1.tar.gz", 10, "GLACIER", OLD, "same"),
        ("b", "v4/", 0, "STANDARD", OLD, "same"),
        ("b", "notes", 7, "STANDARD", OLD, "same"),
        ("c", "copy.ts", 10, "STANDARD", NEW, "same"),
    ]
    return spark.createDataFrame(listing, DATASET_SCHEMAS["object_listing"])


def test_request_counts_exclude_probes_and_sort_descending(spark):
    input_rows = [
        lb_row(http_method="POST", lb_status="502", backend_status="-", uri="/hot")
    ] * 3
    input_rows += [lb_row(), lb_row(scheme="http", uri="/rare")] + [
        lb_row(user_agent="ZmEu")
    ] * 9
    log_df = spark.createDataFrame(input_rows, LB_LOG_SCHEMA)
    expected_method_counts = [
        ("POST", "https", 3),
        ("GET", "http", 1),
        ("GET", "https", 1),
    ]
    assert (
        collect_in_order(lb_reports.lb_method_scheme(log_df)) == expected_method_counts
    )
    assert collect_in_order(lb_reports.lb_status_codes(log_df)) == [
        ("502", "-", 3),
        ("200", "200", 2),
    ]
    assert rows(lb_routes.approx_heavy_uris(log_df, share=0.6)) == [("/hot", 3, 5)]


def test_delivery_lag_is_truncated_to_whole_hours(spark):
    times = (
        "11:00:00.000001",
        "11:00:00.000000",
        "10:30:00.000000",
        "07:00:00.000000",
        "never",
    )
    lines_df = create_lines_df(
        spark, [lb_line(time=f"2024-01-05T{time}Z") for time in times]
    )
    requests_df = lb_requests(
        lines_df.withColumn("delivered_at", lit(utc("2024-01-05 12:00")))
    )
    expected = [("edge", 0, 1, 0.25), ("edge", 1, 2, 0.75), ("edge", 5, 1, 1.0)]
    assert rows(deliveries.delivery_lag_histogram(requests_df)) == expected


def test_backend_joins_to_live_instance_on_private_ip(spark):
    lines = [lb_line(seconds="0.5"), lb_line(seconds="1.5", statuses="503 503")]
    requests_df = lb_requests(
        create_lines_df(spark, [*lines, lb_line(backend="10.0.0.2:80", seconds=2)])
    )
    instances = host("live", private_ip="10.0.0.1"), host(
        "gone", "terminated", private_ip="10.0.0.1"
    )
    clients_df = items(spark, "monitor_client", {"name": "live", "zone": "z"})
    health_df = lb_health.lb_backend_health(
        requests_df, items(spark, "instance", *instances), clients_df
    )
    expected = [
        ("10.0.0.1", 2, 1, 1.0, "live", True),
        ("10.0.0.2", 1, 0, 2.0, None, False),
    ]
    assert rows(health_df) == expected


def test_finds_exposed_instances_and_unused_security_groups(spark):
    groups_df = items(
        spark,
        "security_group",
        {
            "group_id": "web",
            "rules": [OPEN_RULE | {"protocol": "tcp", "to_port": 443}, OPEN_RULE],
        },
        {
            "group_id": "db",
            "rules": [{"ipv4": ["10.0.0.0/8"], "groups": ["idle", "idle"]}],
        },
        {"group_id": "idle", "rules": [{"groups": ["idle"]}]},
    )
    instances_df = items(
        spark,
        "instance",
        host("front", groups=["web", "db"]),
        host("back", groups=["db"]),
        host("gone", "terminated", groups=["web", "idle"]),
    )
    exposed_df = firewall.find_exposed_instances(
        instances_df, groups_df, items(spark, "monitor_client")
    )
    assert rows(exposed_df) == [("front", ["web"], ["all/all", "tcp/443"], False)]
    assert rows(firewall.find_unused_groups(groups_df, instances_df)) == [
        ("idle", None, None, 1)
    ]


def test_keeps_latest_client_registration_per_instance(spark):
    payloads = (
        {"name": "i-1"},
        {"name": "later", "instance_id": "i-1"},
        {"name": "n", "zone": "z"},
    )
    registrations_df = fleet.get_latest_registrations(
        items(spark, "monitor_client", *payloads)
    )
    assert rows(registrations_df) == [
        ("unknown", "i-1", "later", None),
        ("z", "n", "n", None),
    ]


def test_daily_usage_is_sorted_by_date(spark):
    included_requests = [(10, 5, "200", "a"), (9, 1, "200", "a"), (9, 2, "200", "a")]
    excluded_requests = [(9, 4, "404", "a"), (9, 8, "200", "Pingdom.com")]
    input_rows = [
        (2024, 1, day, 0, size, "v4", "1x1", *rest)
        for day, size, *rest in included_requests + excluded_requests
    ]
    usage_df = cdn_reports.cdn_per_day(
        spark.createDataFrame(input_rows, CDN_LOG_SCHEMA)
    )
    assert collect_in_order(usage_df) == [("2024-1-9", 3, 2), ("2024-1-10", 5, 1)]


def test_classifies_titles_as_active_cold_or_no_origin(spark, objects):
    lines_df = create_lines_df(
        spark, [cdn_line(size=3), cdn_line(path="/v4/lost/a_1x1.ts", size=4)]
    )
    assert rows(
        cdn_insights.cdn_origin_usage(cdn_requests(lines_df), objects, "b")
    ) == [
        ("notes", 1, 7, 0, 0, "cold"),
        ("v4/cold", 1, 10, 0, 0, "cold"),
        ("v4/lost", 0, 0, 1, 4, "no_origin"),
        ("v4/show", 1, 10, 1, 3, "active"),
    ]


def test_finds_stale_folders_and_duplicate_content(objects):
    assert rows(storage_insights.find_stale_folders(objects, NEW)) == [
        ("b", "notes", 1, 1, 7, 7, OLD, True),
        ("b", "v4", 2, 1, 10, 0, NEW, False),
    ]
    expected_duplicates = [("same", 10, 3, 2, 20, "b", "v4/cold/1.tar.gz")]
    assert rows(storage_insights.find_duplicate_content(objects)) == expected_duplicates


def test_counts_objects_by_storage_class_extension_and_month(objects):
    facts_df = inventory.build_object_facts(objects.where("bucket_name = 'b'"), NEW)

    def collect_counts(report_fn):
        return [
            (str(key), file_count)
            for _, key, file_count in collect_in_order(report_fn(facts_df))
        ]

    assert collect_counts(inventory.objects_by_storage_class) == [
        ("GLACIER", 1),
        ("STANDARD", 2),
    ]
    assert collect_counts(inventory.objects_by_extension) == [
        ("", 1),
        (".gz", 1),
        (".ts", 1),
    ]
    assert collect_counts(inventory.objects_by_month) == [
        ("2020-01-01", 2),
        ("2024-03-01", 1),
    ]


def test_record_histograms_and_expiry_counts(spark):
    input_rows = [
        ("n", None, "a", 1, 863_999),
        ("n", "", "b", 1, 864_000),
        ("n", "", "c", 2, None),
    ]
    records_df = spark.createDataFrame(input_rows, DATASET_SCHEMAS["kv_records"])
    assert rows(keyvalue.kv_by_generation(records_df)) == [
        ("n", "", 1, 2),
        ("n", "", 2, 1),
    ]
    expiry_days = None, date(2024, 3, 10), date(2024, 3, 11)
    assert rows(keyvalue.kv_by_expiry_day(records_df, NEW)) == [
        ("n", "", day, 1) for day in expiry_days
    ]
    assert rows(keyvalue.kv_expiry_counts(records_df)) == [("n", "", 3, 1)]


def test_purge_counts_rows_and_not_cells(spark):
    row_keys = "old-1", "old-1", "old-2", "new-1", "odd"
    cells_df = spark.createDataFrame(
        [(key, "f", str(i), "") for i, key in enumerate(row_keys)], CELLS_SCHEMA
    )
    counts_df = cells.count_rows_by_purge_class(
        cells.classify_row_keys(cells_df, cells.PurgeRule("old", r"-\d"))
    )
    assert rows(counts_df) == [
        ("delete", True, 2),
        ("keep", False, 1),
        ("suspect", False, 1),
    ]
