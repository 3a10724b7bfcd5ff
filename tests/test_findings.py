"""Tests for the audit findings register. All documents and names are synthetic."""

import json
import re
from itertools import product

import pytest

from opslens.operators.finding_history import finding_ages, finding_trend
from opslens.operators.findings import AuditPolicy, run_audits
from opslens.operators.snapshots import first_snapshot, snapshot_as_of
from opslens.plans import audit_register
from opslens.plans.audit_register import AuditRegister
from opslens.schemas import DATASET_SCHEMAS
from opslens.workspace import materialize
from tests.support import SimulatedCrash, file_states, rows, stop

POLICY = AuditPolicy("o", "platform", "owners")
OPEN_RULES = [{"ipv4": ["0.0.0.0/0"]}, {"ipv4": ["10.0.0.0/8"]}]
STATUS_COLUMNS = "audit_name", "subject", "finding_status"

FETCHES = [
    ("security_group", '{"group_id": "closes", "rules": ['),
    ("security_group", {"group_id": "closes", "rules": OPEN_RULES}),
    ("security_group", {"group_id": "stays", "rules": OPEN_RULES}),
    ("instance", {"instance_id": "i-1", "zone": "z", "state": "running"}),
    ("monitor_client", {"name": "i-1", "zone": "z"}),
    ("repo", {"org": "o", "repo": "r", "private": True}),
    ("team", {"org": "o", "team_id": 1, "team_name": "not yet platform"}),
    ("team", {"org": "o", "team_id": 2, "team_name": "owners"}),
    ("grant", {"org": "o", "repo": "r", "team_id": 2, "permission": "admin"}),
    ("grant", {"org": "o", "repo": "r", "team_id": 3, "permission": "admin"}),
    ("security_group", {"group_id": "closes", "rules": OPEN_RULES[1:]}),
    ("monitor_client", {"name": "i-1", "zone": "elsewhere"}),
    ("team", {"org": "o", "team_id": 1, "team_name": "platform"}),
    ("security_group", '{"error": "throttled"}'),
]


@pytest.fixture(scope="module")
def docs(spark):
    payloads = (
        (kind, body if isinstance(body, str) else json.dumps(body))
        for kind, body in FETCHES
    )
    records = [(seq, *payload) for seq, payload in enumerate(payloads)]
    return materialize(
        spark.createDataFrame(records, DATASET_SCHEMAS["api_docs"]).coalesce(1)
    )


def found(spark, subjects):
    return spark.createDataFrame(
        [("a", s) for s in subjects], "audit_name string, subject string"
    )


def test_findings_are_new_open_or_resolved_between_two_snapshots(spark, docs, tmp_path):
    register = AuditRegister(spark, str(tmp_path))
    register.audit(first_snapshot(docs), POLICY, "first")
    assert rows(
        register.audit(snapshot_as_of(docs), POLICY, "second"), *STATUS_COLUMNS
    ) == [
        ("excess_admin", "o/r/3", "open"),
        ("missing_grant", "o/r/1", "new"),
        ("open_group", "closes", "resolved"),
        ("open_group", "stays", "open"),
        ("unmonitored", "i-1", "new"),
    ]


def test_snapshot_as_of_earlier_fetch(docs):
    assert rows(run_audits(snapshot_as_of(docs, 3), POLICY)) == [
        ("open_group", "closes"),
        ("open_group", "stays"),
        ("unmonitored", "i-1"),
    ]


def test_merge_preserves_finding_history_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    register = AuditRegister(spark, str(tmp_path))
    register.merge(found(spark, ["back", "gone", "stays", "stays"]), "1")
    register.merge(found(spark, ["stays"]), "2")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(audit_register, "write_bytes", stop)
        register.merge(found(spark, ["back", "stays"]), "3")
    register.merge(found(spark, ["back", "stays"]), "3")
    assert rows(register.findings().drop("audit_name")) == [
        ("back", "new", "1", "3", "3", None, 2),
        ("gone", "resolved", "1", "1", "1", "2", 1),
        ("stays", "open", "1", "1", "3", None, 1),
    ]

    before = file_states(tmp_path)
    for run_id in register.runs():
        AuditRegister(spark, str(tmp_path)).merge(
            found(spark, ["back", "stays"]), run_id
        )
    assert file_states(tmp_path) == before and register.runs() == ["1", "2", "3"]


def test_finding_ages_and_trend_for_all_five_run_histories(spark, tmp_path):
    # Each subject name encodes its history: "x" marks a run that reports the finding.
    histories = ["".join(flags) for flags in product("x-", repeat=5) if "x" in flags]
    register = AuditRegister(spark, str(tmp_path))
    runs = ["mon", "tue", "wed", "thu", "fri"]
    for run_index, run_id in enumerate(runs):
        register.merge(
            found(spark, [h for h in histories if h[run_index] == "x"]), run_id
        )

    def build_age_row(history):
        durations = [len(streak) for streak in re.findall("x+", history)]
        age = len(history) - len(history.rstrip("x"))
        return (
            "a",
            history,
            runs[history.index("x")],
            len(durations),
            sum(durations),
            max(durations),
            age,
        )

    def build_trend_row(run_no):
        patterns = "-*x", ".*x-+x", ".*x-", ".*x"
        counts = (
            sum(bool(re.fullmatch(p, h[:run_no])) for h in histories) for p in patterns
        )
        return "a", run_no, runs[run_no - 1], *counts

    assert rows(finding_ages(register.spells(), runs)) == sorted(
        map(build_age_row, histories)
    )
    assert rows(finding_trend(register.spells(), runs)) == list(
        map(build_trend_row, range(1, 6))
    )


def test_replay_merges_only_pending_runs_in_fetch_order(spark, docs, tmp_path):
    register = AuditRegister(spark, str(tmp_path))
    register.replay(docs, POLICY, {"early": 3})
    register.replay(docs, POLICY, {"last": 13, "middle": 9, "early": 3})
    assert register.runs() == ["early", "middle", "last"]
    assert rows(
        register.spells().where("subject IN ('i-1', 'closes')").drop("audit_name")
    ) == [
        ("closes", 1, "early", "last"),
        ("i-1", 1, "early", "middle"),
        ("i-1", 2, "last", None),
    ]
    trend_df = finding_trend(register.spells(), register.runs()).where(
        "audit_name = 'excess_admin'"
    )
    assert rows(trend_df, "run_no", "first_seen", "backlog") == [
        (1, 0, 0),
        (2, 1, 1),
        (3, 0, 1),
    ]
