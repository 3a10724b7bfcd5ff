"""End-to-end CLI tests covering argument parsing, output files and console output."""

import shlex

import pytest

from opslens.cli import EXIT_USAGE_ERROR, build_parser, commands, main
from opslens.plans.audit_register import AuditRegister
from tests.support import (
    capture_line,
    cdn_line,
    lb_line,
    report_records,
    rows,
    write_log,
)


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run_command(line):
        paths = {"data": data_root / "sf0.001", "tmp": tmp_path}
        return main([arg.format(**paths) for arg in shlex.split(line)])

    return run_command


def test_options_fall_back_to_environment_variables():
    environment = {
        "OPSLENS_TABLE": "t",
        "OPSLENS_SOURCES": "a,b",
        "OPSLENS_OVERWRITE": "1",
    }
    options = build_parser(environment).parse_args(["lb-logs", "--table", "given"])
    assert (options.table, options.sources, options.overwrite) == (
        "given",
        ["a", "b"],
        True,
    )
    with pytest.raises(SystemExit):
        build_parser({}).parse_args(["lb-logs"])


def test_log_commands(spark, run, tmp_path, monkeypatch):
    write_log(tmp_path / "lb/a.log", lb_line())
    write_log(tmp_path / "cdn/a.log", cdn_line(), compress=True)
    write_log(
        tmp_path / "captures/2024-03-13.log", capture_line("GET /a"), compress=True
    )
    run("new-lb-logs --inbox {tmp}/lb --output {tmp}/new")
    run(
        "cdn-logs --sources {tmp}/cdn --table {tmp}/cdn-table --report-path {tmp}/cdn-report"
    )
    run(
        "replay-list --inbox {tmp}/captures --output {tmp}/calls --target-host t --days 2024-03-13"
    )
    monkeypatch.setenv("OPSLENS_TABLE", "catalog:command_line_requests")
    run("lb-logs --sources {tmp}/lb --report-path {tmp}/lb-report")
    assert spark.read.parquet(f"{tmp_path}/new/rows").count() == 1
    assert report_records(tmp_path / "lb-report")[2] == ["2024-1-5", "1"]
    assert report_records(tmp_path / "cdn-report")[2] == ["2024-1-5", "4096", "1"]
    assert rows(spark.read.parquet(f"{tmp_path}/calls/rows"), "url") == [
        ("http://t/a",)
    ]


def test_database_credentials_come_from_options_or_environment(run, monkeypatch):
    tables = []
    monkeypatch.setattr(
        commands,
        "analyze_lb_logs",
        lambda _, table, *_args, **_kwargs: tables.append(table),
    )
    # The JDBC URL and credentials are dummy values.
    monkeypatch.setenv("OPSLENS_DB_PASSWORD", "made-up")
    run("lb-logs --table log --jdbc-url jdbc:mysql://db.example/logs --db-user reader")
    assert tables[0].options == {"user": "reader", "password": "made-up"}
    assert tables[0].split_by == ("log_year", "log_month", "log_day")


def test_storage_commands(run, tmp_path):
    write_log(tmp_path / "root/a/b.txt", "text")
    run("list-objects --roots {tmp}/root --output {tmp}/objects")
    run("inventory --objects {tmp}/objects --report-path {tmp}/report --kind summary")
    assert report_records(tmp_path / "report")[2][:2] == ["root", "1"]
    assert run("copy-tree --source {tmp}/root --target {tmp}/copy") == 0
    (tmp_path / "copy/a/b.txt").write_text("changed")
    assert run("copy-tree --source {tmp}/root --target {tmp}/copy --check-only") == 1


def test_maintenance_commands(spark, run, tmp_path):
    write_log(tmp_path / "lb/a.log", lb_line())
    run("lb-logs --sources {tmp}/lb --table {tmp}/table")
    maintain_command = (
        "maintain-logs --table {tmp}/table --archive {tmp}/old --retention-days 30"
    )
    run(f"{maintain_command} --dry-run")
    assert not list(tmp_path.glob("old/*"))
    run(maintain_command)
    assert spark.read.parquet(f"{tmp_path}/old").count() == 1
    run("sync-tree --source {tmp}/lb --archive {tmp}/copy")
    assert run("inbox-audit --feeds lb={tmp}/copy") == 0
    assert run("inbox-audit --feeds cdn={tmp}/copy") == 1
    run(
        "refresh-inventory --roots {tmp}/copy --table {tmp}/inventory --output {tmp}/changes"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/changes"), "change_kind") == [
        ("added",)
    ]


def test_commands_with_json_config_files(run, tmp_path):
    write_log(tmp_path / "rules.json", '{"min_age_days": 1, "target_class": "GLACIER"}')
    write_log(
        tmp_path / "map.json",
        '[{"name": "state", "family": "d", "qualifier": "state"}]',
    )
    objects_path = "{data}/object_listing.parquet"
    cells_path = "{data}/wide_cells.parquet"
    run(
        f"age-objects --objects {objects_path} --rules {{tmp}}/rules.json --output {{tmp}}/aged"
    )
    run(
        f"export-cells --cells {cells_path} --mapping {{tmp}}/map.json --output {{tmp}}/typed"
    )
    assert list(tmp_path.glob("aged/plan/part-*")) and list(
        tmp_path.glob("typed/*/rows/part-*")
    )


def test_audit_commands(spark, run, tmp_path):
    run("api-snapshot --docs {data}/api_docs.parquet --snapshot {tmp}/snapshot")
    output_subdirs = {
        "open-groups": "",
        "key-owners": "",
        "unmonitored": "",
        "sanitize-repos --org larkspur --team platform": "/grants",
        "grant-topic --org larkspur --team platform --topic webserver --permission pull": "/repos",
    }
    for index, (command, subdir) in enumerate(output_subdirs.items()):
        run(f"{command} --snapshot {{tmp}}/snapshot --output {{tmp}}/{index}")
        assert spark.read.parquet(f"{tmp_path}/{index}{subdir}").count() > 0
    run("export-dns --snapshot {tmp}/snapshot --output {tmp}/dns")
    assert (tmp_path / "dns/config/_SUCCESS").exists()


@pytest.mark.parametrize(
    "line",
    [
        "http-timings --traces {data}/http_traces.parquet --report-path {tmp}/out",
        "metric-density --catalog {data}/metric_catalog.parquet --output {tmp}/out"
        " --points {data}/metric_points.parquet --as-of 2024-03-31T12:00",
        "kv-statistics --records {data}/kv_records.parquet --output {tmp}/out --percent 50",
        "kv-expire --records {data}/kv_records.parquet --output {tmp}/out"
        " --namespace default --set-name test",
        "purge-rows --cells {data}/wide_cells.parquet --output {tmp}/out --delete-pattern =201",
        "cell-table --table {tmp}/cells --cells {data}/wide_cells.parquet"
        " --edits {data}/cell_edits.parquet --compact --output {tmp}/out",
        "backfill --source {data}/lb_log.parquet --table {tmp}/out --partition-col logdate"
        " --day 'make_date(log_year, log_month, log_day)' --start 2024-03-01 --end 2024-03-09",
        "audit --docs {data}/api_docs.parquet --table {tmp}/findings --run-id 1 --org larkspur"
        " --team platform --output {tmp}/out",
        "query --name lb_top_ips --data-dir {data} --output {tmp}/out",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_its_output(run, tmp_path, line):
    assert run(line) == 0
    assert list((tmp_path / "out").rglob("part-*"))


def test_restore_and_hold_commands(spark, run, tmp_path, capsys):
    write_log(tmp_path / "lb/a.log", lb_line())
    tier_args = "--table {tmp}/live --archive {tmp}/cold"
    run("lb-logs --sources {tmp}/lb --table {tmp}/cold")
    (tmp_path / "live").mkdir()
    date_args = (
        "--start 2024-01-05 --end 2024-01-06 --until 2024-04-07 --as-of 2024-03-31"
    )
    assert (
        run(f"restore-logs {tier_args} --hold outage {date_args}")
        == run(f"log-holds {tier_args}")
        == 0
    )
    assert (
        "outage: 2024-01-05 to 2024-01-06, until 2024-04-07" in capsys.readouterr().out
    )
    assert spark.read.parquet(f"{tmp_path}/live").count() == 1
    assert [run(f"log-holds {tier_args} --lift outage") for _ in range(2)] == [
        0,
        EXIT_USAGE_ERROR,
    ]


def test_scrub_command_fails_until_the_archive_is_repaired(run, tmp_path):
    for folder in ("archive", "replica"):
        write_log(tmp_path / folder / "a.log", "whole")
    path_args = "--archive {tmp}/archive --manifest {tmp}/manifest"
    run(f"seal-archive {path_args}")
    write_log(tmp_path / "archive/a.log", "damage made up for the test")
    assert run(f"scrub-archive {path_args}") == 1
    assert run(f"scrub-archive {path_args} --replicas {{tmp}}/replica") == 0
    assert (tmp_path / "archive/a.log").read_text() == "whole\n"


def test_cell_export_round_trips_without_a_mapping(spark, run, data_root, tmp_path):
    cells_arg = "--cells {data}/wide_cells.parquet"
    run(f"export-cells {cells_arg} --output {{tmp}}/export --hour-label yyyymmddhh=")
    run("import-cells --source {tmp}/export --output {tmp}/cells")
    original_df = spark.read.parquet(f"{data_root}/sf0.001/wide_cells.parquet")
    assert rows(spark.read.parquet(f"{tmp_path}/cells")) == rows(original_df)
    assert run(f"cell-profile {cells_arg}") == 0


def test_history_command(spark, run, tmp_path, capsys):
    assert run("audit-history --table {tmp}") == EXIT_USAGE_ERROR
    findings_df = spark.sql("SELECT 'open_group' AS audit_name, 'sg-1' AS subject")
    AuditRegister(spark, str(tmp_path)).merge(findings_df, "first")
    for option, column in (("", "longest_spell"), ("--per-run", "backlog")):
        run(f"audit-history --table {{tmp}} {option}")
        assert column in capsys.readouterr().out


def test_stream_command(spark, run, tmp_path, capsys):
    write_log(tmp_path / "inbox/a.log", lb_line())
    run("stream --job lb-ingest --inbox {tmp}/inbox --output {tmp}/job")
    assert spark.read.parquet(f"{tmp_path}/job/table").count() == 1
    assert (
        run("stream --job cell-edits --inbox {tmp}/inbox --output {tmp}/other")
        == EXIT_USAGE_ERROR
    )
    assert "lacks an option" in capsys.readouterr().err


def test_sql_command(run, capsys):
    run(
        "sql --tables mine={data}/lb_log.parquet --statement 'SELECT max(log_year) FROM mine'"
    )
    assert "2024" in capsys.readouterr().out
    run("sql --statement 'SELECT * FROM range(250)'")
    assert "250 rows in all" in capsys.readouterr().out
    assert run("sql --statement ' '") == EXIT_USAGE_ERROR
    assert "the statement is empty" in capsys.readouterr().err


def test_duplicate_load_is_detected_and_retracted(run, tmp_path):
    write_log(tmp_path / "cdn/a.log", cdn_line(), cdn_line(), compress=True)
    load_args = "--sources {tmp}/cdn --table {tmp}/live"
    run(f"cdn-logs {load_args}")
    run(f"salvage-logs {load_args} --rejected-path {{tmp}}/aside")
    tier_args = f"--feed cdn {load_args} --archive {{tmp}}/archive"
    reconcile_command = (
        f"reconcile-logs {tier_args} --start 2024-01-05 --end 2024-01-05"
    )
    assert run(reconcile_command) == 1
    assert run(f"retract-logs {tier_args} --retraction doubled") == 0
    assert run(reconcile_command) == 0
