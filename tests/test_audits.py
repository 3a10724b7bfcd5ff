"""Tests for API snapshots and their audits. All documents, names and keys are synthetic."""

import json

import pytest

from opslens.operators import access_keys, dns, firewall, fleet, repositories
from opslens.operators.snapshots import current_items, detect_item_changes
from opslens.plans import repository_rights
from opslens.plans.dns_export import export_zones
from opslens.plans.snapshot_load import load_snapshot, read_snapshot
from opslens.schemas import DATASET_SCHEMAS, LB_LOG_SCHEMA
from tests.support import lb_row, report_text, rows

OPEN_RULE = {"ipv4": [None, "0.0.0.0/0"]}


def documents(spark, kind, *bodies):
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return spark.createDataFrame(
        [(seq, kind, text) for seq, text in enumerate(texts)],
        DATASET_SCHEMAS["api_docs"],
    )


def items(spark, kind, *bodies):
    return current_items(documents(spark, kind, *bodies), kind)


def rrset(name, rrtype, *rdata, zone="example.com."):
    return {
        "zone": zone,
        "owner_name": name,
        "rrtype": rrtype,
        "ttl": 60,
        "rdata": rdata,
    }


def test_only_well_formed_objects_with_a_key_are_valid(spark, tmp_path):
    cases = {
        '{"name": "é"}': ("superseded", 1),
        ' {"extra": [{"seal": 1}], "seal": "x", "name": "\\u00e9"}\n': ("current", 1),
        '{"name": ""}': ("current", 2),
    }
    invalid = [
        '{"name": "é"} trailing',
        '{"name": "é"}]',
        '{"name": "é"}, {"name": "é"}',
        '{"name": "é", "more": [{"cut": ',
        "{'name': 'é'}",
        '[{"name": "é"}]',
        '{"name": null}',
        '{"Name": "é"}',
        "null",
        "",
    ]
    outcomes = load_snapshot(
        documents(spark, "bucket", *cases, *invalid), str(tmp_path)
    )
    expected = [*cases.values(), *[("invalid", None)] * len(invalid)]
    assert [row[2:] for row in rows(outcomes)] == expected
    assert rows(read_snapshot(spark, str(tmp_path), "bucket")) == [("", 2), ("é", 1)]
    assert rows(items(spark, "bucket", *cases, *invalid)) == [("", 2), ("é", 1)]
    assert [
        body for *_, body in rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    ] == invalid


def test_new_load_overwrites_snapshot(spark, tmp_path):
    load_snapshot(documents(spark, "bucket", {"name": "old"}), str(tmp_path))
    outcomes = load_snapshot(
        documents(spark, "unheard-of", {"name": "new"}), str(tmp_path)
    )
    assert rows(outcomes, "outcome") == [("invalid",)]
    assert rows(read_snapshot(spark, str(tmp_path), "bucket")) == []


def test_drift_compares_the_last_two_valid_fetches(spark):
    fetches = [
        {"name": "settled", "zone": "old"},
        {"name": "settled", "zone": "new"},
        {"zone": "new", "name": "settled", "account_id": None, "unlisted": 1},
        {"name": "moved", "zone": "a"},
        '{"name": "moved", "zone": "cut',
        {"name": "moved", "account_id": ""},
    ]
    changes = detect_item_changes(documents(spark, "monitor_client", *fetches))
    assert rows(changes) == [
        ("monitor_client", ["moved"], 3, 5, ["zone", "account_id"])
    ]


def test_tags_and_labels(spark):
    tags = {
        "none": None,
        "skipped": [
            {"value": "v"},
            {"key": "Name"},
            None,
            {"key": "name", "value": "lower"},
        ],
        "twice": [
            {"key": key, "value": value}
            for key, value in [("cluster", "c"), ("Name", "z"), ("Name", "")]
        ],
    }
    hosts = items(
        spark,
        "instance",
        *({"instance_id": i, "state": "stopped", "tags": t} for i, t in tags.items()),
    )
    assert rows(fleet.instance_tags(hosts), "instance_id", "tags") == [
        ("none", []),
        ("skipped", [("name", "lower")]),
        ("twice", [("Name", ""), ("cluster", "c")]),
    ]
    labels = rows(
        fleet.find_unmonitored_instances(hosts, items(spark, "monitor_client")),
        "host_label",
    )
    assert labels == [("Instance none",), ("Instance skipped",), ("Name:  (twice)",)]


def test_hosts_match_monitor_clients_only_in_same_zone(spark):
    hosts = items(
        spark,
        "instance",
        {"instance_id": "fine", "state": "running", "zone": "a"},
        {"instance_id": "moved", "state": "running", "zone": "b", "region": "north"},
        {"instance_id": "zoneless", "state": "running"},
        {"instance_id": "gone", "zone": "a"},
    )
    registered = [
        {"name": name, "zone": "a"} for name in ("fine", "moved", "gone", "ghost")
    ]
    clients = items(
        spark, "monitor_client", *registered, {"name": "n", "instance_id": "zoneless"}
    )
    assert rows(fleet.find_unmonitored_instances(hosts, clients), "instance_id") == [
        ("moved",),
        ("zoneless",),
    ]
    assert rows(
        fleet.find_unmonitored_instances(hosts, clients, "north"), "instance_id"
    ) == [("moved",)]
    assert dict(
        rows(fleet.find_stale_monitor_clients(clients, hosts), "host_id", "reason")
    ) == {
        "ghost": "unknown_host",
        "gone": "not_live",
        "moved": "wrong_zone",
        "zoneless": "wrong_zone",
    }


def test_open_security_group_lists_all_rules(spark):
    groups = items(
        spark,
        "security_group",
        {"group_id": "open", "rules": [{"protocol": "tcp", "to_port": 22}, OPEN_RULE]},
        {"group_id": "six", "rules": [{"ipv6": ["::/0"]}, None]},
        {"group_id": "bare"},
    )
    assert rows(firewall.open_security_groups(groups).drop("group_name", "vpc_id")) == [
        ("open", 1, "tcp", 22, "", ""),
        ("open", 2, None, None, "0.0.0.0/0", ""),
    ]


def test_cidr_matching_allows_overlaps_and_ignores_host_bits(spark):
    cidrs = [
        "0.0.0.0/0",
        "10.1.2.3/8",
        "10.0.0.1/32",
        "255.0.0.0/1",
        "1.2.3.256/8",
        "1.2.3.4/33",
        "x",
    ]
    groups = items(
        spark, "security_group", {"group_id": "g", "rules": [{"ipv4": cidrs}] * 2}
    )
    addresses = [
        "10.0.0.1",
        "10.0.0.1",
        "010.0.0.1",
        "10.255.0.9",
        "11.0.0.0",
        "300.0.0.1",
        "::1",
        "",
    ]
    log_df = spark.createDataFrame(
        [lb_row(source_ip=ip) for ip in addresses], LB_LOG_SCHEMA
    )
    assert rows(firewall.aggregate_traffic_by_cidr(groups, log_df)) == [
        ("0.0.0.0/0", 1, 5, 4),
        ("10.0.0.1/32", 1, 3, 2),
        ("10.1.2.3/8", 1, 4, 3),
        ("255.0.0.0/1", 1, 0, 0),
    ]


def test_access_keys(spark):
    owners = {"K1": "ann", "K2": "ann", "K3": "Ann"}
    keys = items(
        spark,
        "access_key",
        *({"access_key_id": k, "user_name": u} for k, u in owners.items()),
    )
    users = items(
        spark,
        "user",
        {"user_name": "ann"},
        {"user_name": "ann"},
        {"user_name": "keyless"},
    )
    assert rows(access_keys.access_key_owners(users, keys)) == [
        ("K1", "ann"),
        ("K2", "ann"),
    ]
    assert rows(access_keys.access_key_owners(users, keys, "K2")) == [("K2", "ann")]

    uris = [
        "/?a=1&KeyId=K1&KeyId=K2",
        "/?KeyId=&KeyId=K2",
        "/&KeyId=K2",
        "/?a?KeyId=K2",
        "/?KeyId=k?1",
    ]
    log_df = spark.createDataFrame([lb_row(uri=uri) for uri in uris], LB_LOG_SCHEMA)
    statuses = dict(
        rows(access_keys.access_key_usage(keys, log_df), "access_key_id", "verdict")
    )
    assert statuses == {"K1": "used", "K2": "unused", "K3": "unused", "k?1": "unknown"}


@pytest.fixture
def organisation(spark):
    repos = [
        {
            "org": "o",
            "repo": name,
            "private": name != "public",
            "topics": ["web", "web", None],
        }
        for name in ("admin", "bare", "blank", "public", "pull")
    ]
    teams = {1: "core", 2: "core", 3: "owners", 4: "owners"}
    grants = [("admin", team_id, "admin") for team_id in (1, 3, 4, 9)]
    grants += [("blank", 1, None), ("public", 9, "admin"), ("pull", 1, "pull")]
    return (
        items(spark, "repo", *repos),
        items(
            spark,
            "team",
            *({"org": "o", "team_id": i, "team_name": n} for i, n in teams.items()),
        ),
        items(
            spark,
            "grant",
            *(
                {"org": "o", "repo": r, "team_id": t, "permission": p}
                for r, t, p in grants
            ),
        ),
    )


def test_sanitize_permissions_is_idempotent(spark, tmp_path, organisation):
    repos, teams, grants = organisation
    policy = {"org": "o", "required_team": "core", "admin_team": "owners"}
    sanitized_df = repository_rights.sanitize_permissions(
        repos, teams, grants, f"{tmp_path}/1", **policy
    )
    assert rows(spark.read.parquet(f"{tmp_path}/1/plan").drop("org")) == [
        ("admin", 1, "admin", "push", "downgraded"),
        ("admin", 9, "admin", "push", "downgraded"),
        ("bare", 1, None, "push", "added"),
    ]
    rerun_df = repository_rights.sanitize_permissions(
        repos, teams, sanitized_df, f"{tmp_path}/2", **policy
    )
    assert rows(rerun_df, "change_kind") == [("none",)] * 8
    assert rows(repositories.plan_admin_downgrades(*organisation, "o", None)) == []


def test_grant_by_topic_can_downgrade_permission_and_adds_topic_once(
    spark, tmp_path, organisation
):
    request = {
        "org": "o",
        "team": "core",
        "topic": "web",
        "permission": "pull",
        "new_topic": "new",
    }
    result_df = repository_rights.grant_by_topic(
        *organisation, str(tmp_path), **request
    )
    before = {"admin": "admin", "bare": None, "blank": None, "pull": "pull"}
    topics = ["web", "web", None, "new"]
    assert rows(result_df) == [
        ("o", repo, 1, old, "pull", topics) for repo, old in before.items()
    ]
    repos = spark.read.parquet(f"{tmp_path}/repos")
    assert rows(repositories.add_topic(repos, "o", "web", "new")) == rows(repos)


@pytest.mark.parametrize(
    "fault", [{"org": ""}, {"team": "nobody"}, {"topic": ""}, {"permission": "own"}]
)
def test_invalid_request_writes_nothing(tmp_path, organisation, fault):
    request = {"org": "o", "team": "core", "topic": "web", "permission": "pull"} | fault
    with pytest.raises((ValueError, LookupError)):
        repository_rights.grant_by_topic(*organisation, str(tmp_path), **request)
    assert not list(tmp_path.iterdir())


def test_zone_export(spark, tmp_path):
    rrsets = items(
        spark,
        "rrset",
        rrset("*.example.com.", "TXT (16)", 'say "100%"', "b\\"),
        rrset("_.example.com.", "TXT"),
        rrset("x", "A") | {"ttl": None},
    )
    exported = rows(
        export_zones(rrsets, str(tmp_path)),
        "owner_name",
        "name_clash",
        "config_block",
        "state_entry",
    )
    (_, has_name_collision, block, entry), (_, _, empty_block, _) = exported
    name = "__example_com_example_com_TXT"
    assert has_name_collision and 'rdata = [""]' in empty_block
    assert block == (
        f'resource "{dns.RESOURCE_TYPE}" "{name}" {{\n\tzone = "example.com."\n'
        '\tname = "*.example.com."\n\trdata = ["say \\"100%\\"", "b\\"]\n'
        '\ttype = "TXT"\n\tttl = 60\n}\n'
    )
    attributes = {
        "zone": "example.com.",
        "id": name,
        "ttl": "60",
        "type": "TXT",
        "name": "*.example.com.",
    }
    resource = {"depends_on": [], "primary": {"id": name, "attributes": attributes}}
    assert json.loads(entry) == {f"{dns.RESOURCE_TYPE}.{name}": resource}
    assert report_text(tmp_path / "config") in (
        block + empty_block,
        empty_block + block,
    )
    assert entry in report_text(tmp_path / "state").splitlines()
    assert rows(spark.read.parquet(f"{tmp_path}/incomplete"), "owner_name") == [("x",)]


def test_alias_resolution_outcomes(spark):
    targets = {
        "a.": "B",
        "b": "Host.example.com",
        "apex": "example.com",
        "lookalike": "notexample.com",
        "lost": "x.y.example.com.",
        "self": "self.",
        "tail": "self",
    }
    aliases = [
        rrset(name, "CNAME (5)", target, "ignored") for name, target in targets.items()
    ]
    others = [
        rrset("A", "CNAME", "older"),
        rrset("host.example.com.", "AAAA"),
        rrset("e", "CNAME"),
    ]
    assert rows(dns.resolve_aliases(items(spark, "rrset", *others, *aliases))) == [
        ("a", "host.example.com", 2, "address"),
        ("apex", "example.com", 1, "dangling"),
        ("b", "host.example.com", 1, "address"),
        ("lookalike", "notexample.com", 1, "external"),
        ("lost", "x.y.example.com", 1, "dangling"),
        ("self", None, None, "loop"),
        ("tail", None, None, "loop"),
    ]


def test_dns_name_matches_longest_wildcard(spark):
    rrsets = items(
        spark,
        "rrset",
        *(rrset(name, "A") for name in ("*.x.", "*.b.x", "idle.x")),
        rrset("x", "MX"),
    )
    log_df = spark.createDataFrame(
        [lb_row(domain_name=d) for d in ("A.b.x.", "b.x", "x", "É.x", ".", "")],
        LB_LOG_SCHEMA,
    )
    assert rows(dns.count_requests_by_dns_name(rrsets, log_df)) == [
        ("a.b.x", 1, "*.b.x", "wildcard"),
        ("b.x", 1, "*.x", "wildcard"),
        ("idle.x", 0, "idle.x", "exact"),
        ("x", 1, None, "none"),
        ("É.x", 1, "*.x", "wildcard"),
    ]
