"""Tests for load balancer reports and the jobs that load the request table."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from opslens.operators import lb_reports
from opslens.operators.traffic import drop_probe_traffic
from opslens.plans import lb_analyzer
from opslens.schemas import LB_LOG_SCHEMA
from opslens.sinks import ledger
from opslens.sources.tables import read_table
from tests.support import (
    collect_in_order,
    lb_line,
    lb_row,
    report_records,
    report_text,
    rows,
    write_log,
)


def create_lb_log_df(spark, *requests):
    return spark.createDataFrame(requests, LB_LOG_SCHEMA)


def test_derived_grouping_keys(spark):
    log_df = create_lb_log_df(
        spark, lb_row(uri="//a///b/c?d/e", user_agent="My App/2(x) (y)")
    )
    keys = (
        "log_date",
        "root_uri",
        "short_uri",
        "uri_path",
        "short_agent",
        "agent_family",
    )
    assert rows(lb_reports.count_requests(log_df, *keys)) == [
        ("2024-3-5", "/a", "/a/", "//a///b/c", "My", "My App/2(x)", 1)
    ]


def test_probe_filter_ignores_case_and_trailing_spaces(spark):
    probe_agents = ["Pingdom.com_bot", "pINGDOM", "ZmEu", "zmeu  "]
    other_agents = ["", " ZmEu", "ZmEu\t", "ZmEu/2", "ZmEu\n", "not Pingdom"]
    log_df = create_lb_log_df(
        spark, *(lb_row(user_agent=agent) for agent in probe_agents + other_agents)
    )
    assert rows(drop_probe_traffic(log_df), "user_agent") == sorted(
        (agent,) for agent in other_agents
    )


def test_days_sort_chronologically_not_lexicographically(spark, tmp_path):
    log_df = create_lb_log_df(spark, *(lb_row(log_day=day) for day in (10, 9, 10)))
    expected = [("2024-3-9", 1), ("2024-3-10", 2)]
    assert collect_in_order(lb_reports.lb_requests_per_day(log_df)) == expected
    daily_df = (
        lb_analyzer.lb_report(log_df, f"{tmp_path}/r")
        .where("section_no = 1")
        .orderBy("row_no")
    )
    assert collect_in_order(daily_df, "key1", "requests") == expected


def test_ranking_breaks_ties_by_ascending_key(spark):
    log_df = create_lb_log_df(spark, *(lb_row(source_ip=ip) for ip in "dccbZa"))
    assert collect_in_order(lb_reports.lb_top_ips(log_df, k=3)) == [
        (1, "c", 2),
        (2, "Z", 1),
        (3, "a", 1),
    ]


def test_ok_filter_matches_status_200_numerically(spark):
    statuses = ["200", "0200", "-", "", "2000", "-200", "9" * 30]
    log_df = create_lb_log_df(
        spark, *(lb_row(backend_status=status) for status in statuses)
    )
    assert rows(lb_reports.lb_ok_domain_uri(log_df), "requests") == [(2,)]


@pytest.mark.parametrize(
    "report",
    [lb_reports.lb_day_ip, lb_reports.lb_by_path, lb_reports.lb_by_agent_family],
)
def test_unfiltered_counts_include_probes_and_sort_ascending(spark, report):
    names = ["a"] * 3 + ["ZmEu"] * 2 + ["b"]
    log_df = create_lb_log_df(
        spark, *(lb_row(source_ip=name, uri=name, user_agent=name) for name in names)
    )
    assert collect_in_order(report(log_df), "requests") == [(1,), (2,), (3,)]


def test_hourly_counts_sort_by_time_then_count(spark):
    log_df = create_lb_log_df(
        spark,
        *(
            lb_row(log_hour=hour, uri=uri)
            for hour, uri in [(10, "a"), (9, "a"), (9, "a"), (9, "b")]
        ),
    )
    hourly_df = lb_reports.lb_hourly_agent_path(log_df)
    assert collect_in_order(hourly_df, "log_hour", "requests") == [
        (9, 1),
        (9, 2),
        (10, 1),
    ]


def test_analyzer_appends_and_reports_on_full_table(spark, tmp_path):
    write_log(tmp_path / "local/a.log", lb_line(agent="A, B"), "junk")
    write_log(tmp_path / "store/x/b.log", lb_line(time="never"), lb_line(agent="ZmEu"))
    table_path = f"{tmp_path}/table"
    report_path = f"{tmp_path}/report"
    assert (
        lb_analyzer.analyze_lb_logs(spark, table_path, [f"{tmp_path}/local/a.log"])
        is None
    )
    sources = [f"{tmp_path}/local", f"{tmp_path}/sto"]
    lb_analyzer.analyze_lb_logs(
        spark, table_path, sources, report_path, rejected_path=f"{tmp_path}/rejected"
    )

    assert read_table(spark, table_path, LB_LOG_SCHEMA).count() == 4
    assert rows(spark.read.parquet(f"{tmp_path}/rejected"), "line") == [("junk",)]
    sections = report_text(report_path).split("\n\n")
    assert len(sections) == 14 and sections[-1] == ""
    assert sections[0] == "Requests per day\ndate,nbrcalls\n1-1-1,1\n2024-1-5,2"
    assert sections[4].splitlines()[1:3] == ["userAgent,nbrcalls", '"A, B",2']
    assert sections[10].splitlines() == [
        "Top 10 short uri path and response code",
        "short_uri,elbResponseCode,backendResponseCode,nbrcalls",
        "/api/v1,200,200,3",
    ]


def test_report_can_ignore_case(spark, tmp_path):
    create_lb_log_df(spark, lb_row(uri="/Cart "), lb_row(uri="/cart")).write.parquet(
        f"{tmp_path}/table"
    )
    report_df = lb_analyzer.analyze_lb_logs(
        spark, f"{tmp_path}/table", (), f"{tmp_path}/r", ignore_case=True
    )
    assert rows(report_df.where("section_no = 9"), "key1", "requests") == [("/cart", 2)]


def test_empty_sections_keep_their_headings(spark, tmp_path):
    lb_analyzer.lb_report(create_lb_log_df(spark), f"{tmp_path}/report")
    records = report_records(tmp_path / "report")
    assert records[0::3] == [[section.title] for section in lb_reports.SECTIONS]
    assert records[2::3] == [[]] * 13


def test_existing_report_path_fails_before_loading(spark, tmp_path):
    write_log(tmp_path / "a.log", lb_line())
    with pytest.raises(FileExistsError):
        lb_analyzer.analyze_lb_logs(
            spark, f"{tmp_path}/table", [f"{tmp_path}/a.log"], str(tmp_path)
        )
    assert not (tmp_path / "table").exists()


def test_unwritable_report_fails_the_job(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        lb_analyzer.lb_report(
            create_lb_log_df(spark, lb_row()), f"{tmp_path}/file/report"
        )


@pytest.mark.parametrize("stop", ["before the ledger", "within the ledger"])
def test_incremental_load_recovers_from_interruption(
    spark, tmp_path, monkeypatch, stop
):
    def load():
        return lb_analyzer.load_new_lb_logs(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=2
        )

    def write_then_interrupt(*args, **kwargs):
        original_write(*args, **kwargs)
        raise KeyboardInterrupt

    original_write = ledger.write_screened
    write_log(tmp_path / "in/_a [1].log", lb_line(), lb_line(), "")
    load()
    write_log(tmp_path / "in/d.log", lb_line())
    if stop == "before the ledger":
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(ledger, "write_screened", write_then_interrupt)
            load()
    else:
        load()
        (tmp_path / "out/ledger/batch=2/_SUCCESS").unlink()
        (tmp_path / "out/runs/2").rmdir()
    write_log(tmp_path / "in/b.log", "junk")
    write_log(tmp_path / "in/c.log", lb_line())

    load()
    output = load()
    expected = [
        ("_a [1].log", 1, 2, 1),
        ("b.log", 2, 0, 1),
        ("c.log", 2, 1, 0),
        ("d.log", 2, 1, 0),
    ]
    assert rows(output.ledger()) == expected
    assert output.rows().count() == 4


def test_merge_daily_counts_is_idempotent_per_batch(spark, tmp_path):
    summary_path = str(tmp_path)
    lb_analyzer.merge_daily_counts(
        create_lb_log_df(spark, lb_row(log_day=4), lb_row()), summary_path, "old"
    )
    late_df = create_lb_log_df(
        spark,
        lb_row(),
        lb_row(lb_status=""),
        lb_row(log_year=1, log_month=1, log_day=1),
    )
    for _ in range(2):
        lb_analyzer.merge_daily_counts(late_df, summary_path, "late")
    assert rows(
        lb_analyzer.read_daily_counts(spark, summary_path, "late").drop("domain_name")
    ) == [
        (date(2024, 3, 4), "200", 1, "none"),
        (date(2024, 3, 5), "", 1, "inserted"),
        (date(2024, 3, 5), "200", 2, "updated"),
    ]
