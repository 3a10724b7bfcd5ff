"""Tests for lifecycle rules, failure drivers and cache efficiency, with hand-computed results."""

from datetime import date, timedelta

import pytest

from opslens.operators.cdn_insights import cache_efficiency
from opslens.operators.cdn_parsing import cdn_requests
from opslens.operators.lb_failures import SuspectThresholds, find_failure_drivers
from opslens.operators.lifecycle import RULE_SCHEMA, build_lifecycle_plan
from opslens.plans.cleanup import age_objects
from opslens.schemas import DATASET_SCHEMAS, LB_LOG_SCHEMA
from tests.support import cdn_line, lb_row, create_lines_df, rows, utc

NOW = utc("2024-03-31 12:00")
RULES = [
    ("logs", "é-", 365, "DELETE"),
    (None, "", 90, "STANDARD_IA"),
    ("logs", None, 180, "GLACIER"),
    ("logs", "é-", 999, "DELETE"),
    ("", "", 0, "DELETE"),
]


def create_listing_df(spark, *objects):
    records = [
        (bucket, key, 10, tier, NOW - timedelta(days), None)
        for bucket, key, tier, days in objects
    ]
    return spark.createDataFrame(records, DATASET_SCHEMAS["object_listing"])


def test_lifecycle_applies_coldest_matching_tier_and_is_idempotent(spark, tmp_path):
    actions = {
        ("logs", "a", "STANDARD_IA", 180): "GLACIER",
        ("logs", "É-1", "STANDARD", 365): "GLACIER",
        ("logs", "é-", None, 365): "DELETE",
        ("other", "é-1", "REDUCED_REDUNDANCY", 90): "STANDARD_IA",
    }
    unchanged = [
        ("logs", "é-folder/", "STANDARD", 999),
        ("other", "colder", "GLACIER", 999),
        ("other", "future", "STANDARD", -999),
        ("other", "nearly", "STANDARD", 90 - 1e-9),
        ("other", "null", None, 999),
        ("other", "unknown", "standard", 999),
    ]
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    result = age_objects(
        create_listing_df(spark, *actions, *unchanged),
        rules_df,
        f"{tmp_path}/next",
        NOW,
    )
    assert rows(result.plan) == [
        (b, key, 10, old, new) for (b, key, old, _), new in actions.items()
    ]
    transitioned = [
        (b, key, new, days)
        for (b, key, _, days), new in actions.items()
        if new != "DELETE"
    ]
    assert rows(result.objects) == rows(
        create_listing_df(spark, *transitioned, *unchanged)
    )
    assert rows(result.totals) == [
        ("logs", "DELETE", 1, 10),
        ("logs", "GLACIER", 2, 20),
        ("other", "STANDARD_IA", 1, 10),
    ]
    assert rows(build_lifecycle_plan(result.objects, rules_df, NOW)) == []


@pytest.mark.parametrize(
    "rule", [(1, "TAPE"), (1, None), (None, "DELETE"), (-1, "DELETE")]
)
def test_invalid_rule_is_rejected_before_any_write(spark, tmp_path, rule):
    rules_df = spark.createDataFrame([(None, "", *rule)], RULE_SCHEMA)
    with pytest.raises(ValueError, match="a rule needs"):
        age_objects(create_listing_df(spark), rules_df, f"{tmp_path}/next", NOW)
    assert list(tmp_path.iterdir()) == []


def test_lifecycle_plan_is_empty_without_rules(spark):
    objects_df = create_listing_df(spark, ("b", "old", "STANDARD", 999))
    assert (
        rows(
            build_lifecycle_plan(
                objects_df, spark.createDataFrame([], RULE_SCHEMA), NOW
            )
        )
        == []
    )


def test_failure_drivers_include_only_the_most_general_segments(spark):
    def make_requests(count, status, **fields):
        return [lb_row(lb_status=status, **fields)] * count

    log_rows = [
        *make_requests(3, "503", source_ip="", uri="/a?x"),
        *make_requests(3, "200", source_ip=""),
        *make_requests(4, "500", domain_name="d", user_agent="App(1)"),
        *make_requests(5, "200", domain_name="d"),
        *make_requests(5, "200", user_agent="App 2"),
        *make_requests(2, "500", log_hour=8),
        *make_requests(1, "500"),
        *make_requests(77, "200"),
        *make_requests(9, "500", user_agent="ZmEu", uri="/probed"),
        *make_requests(9, "500", log_year=1, uri="/undated"),
    ]
    assert rows(
        find_failure_drivers(spark.createDataFrame(log_rows, LB_LOG_SCHEMA))
    ) == [
        ("domain_name,short_agent", "", "d", "", "", "App", 4, 4, 10.0),
        ("source_ip", "", "", "", "", "", 6, 3, 5.0),
        ("uri_path", "", "", "/a", "", "", 3, 3, 10.0),
    ]


def test_failure_share_threshold_allowing_too_many_segments_is_rejected(spark):
    with pytest.raises(ValueError, match="segments"):
        find_failure_drivers(
            spark.createDataFrame([], LB_LOG_SCHEMA), SuspectThresholds(one_in=10**6)
        )


def test_cache_status_is_parsed_only_from_first_token_after_user_agent(spark):
    suffixes = [
        " HIT",
        "\tHIT\tx",
        '  MISS ttl="60"',
        "",
        " hit",
        " HIT,",
        " PASS MISS",
    ]
    lines = [cdn_line(size=10) + suffix for suffix in suffixes] + [
        cdn_line(size='"-"') + " MISS",
        cdn_line(status="206") + " HIT",
        cdn_line(agent="pingdom") + " HIT",
        cdn_line(time="") + " HIT",
        cdn_line(path="/v4/other/index", agent="A MISS"),
    ]
    assert rows(cache_efficiency(cdn_requests(create_lines_df(spark, lines)))) == [
        (date(2024, 1, 5), "v4/other", 0, 0, 1, 0, 0, None),
        (date(2024, 1, 5), "v4/show", 2, 2, 4, 20, 10, 0.5),
    ]
