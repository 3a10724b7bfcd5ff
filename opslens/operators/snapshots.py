"""Parse raw JSON documents from infrastructure APIs into typed, deduplicated snapshots."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    forall,
    isnotnull,
    lead,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    to_json,
    when,
)

from opslens.functions.basics import once
from opslens.functions.documents import parse_json_object
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import top_per_group
from opslens.workspace import materialize

# Spark SQL type of each field, across all document kinds.
FIELD_TYPES = {
    "access_key_id": "string",
    "account_id": "string",
    "group_id": "string",
    "group_name": "string",
    "groups": "array<string>",
    "instance_id": "string",
    "name": "string",
    "org": "string",
    "owner_name": "string",
    "permission": "string",
    "private": "boolean",
    "private_ip": "string",
    "rdata": "array<string>",
    "region": "string",
    "repo": "string",
    "rrtype": "string",
    "rules": """array<struct<
        protocol: string, to_port: int, ipv4: array<string>, ipv6: array<string>,
        groups: array<string>>>""",
    "state": "string",
    "tags": "array<struct<key: string, value: string>>",
    "team_id": "bigint",
    "team_name": "string",
    "topics": "array<string>",
    "ttl": "bigint",
    "user_name": "string",
    "vpc_id": "string",
    "zone": "string",
}


@dataclass(frozen=True)
class ItemKind:
    """An item kind's required key fields (``identity``) and optional fields (``details``)."""

    identity: tuple[str, ...]
    details: tuple[str, ...] = ()

    @property
    def members(self) -> tuple[str, ...]:
        return (*self.identity, *self.details)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {FIELD_TYPES[name]}" for name in self.members)


KINDS = {
    "bucket": ItemKind(("name",)),
    "user": ItemKind(("user_name",)),
    "access_key": ItemKind(("access_key_id",), ("user_name",)),
    "security_group": ItemKind(("group_id",), ("group_name", "vpc_id", "rules")),
    "instance": ItemKind(
        ("instance_id",), ("region", "zone", "state", "private_ip", "groups", "tags")
    ),
    "monitor_client": ItemKind(("name",), ("zone", "instance_id", "account_id")),
    "repo": ItemKind(("org", "repo"), ("private", "topics")),
    "team": ItemKind(("org", "team_id"), ("team_name",)),
    "grant": ItemKind(("org", "repo", "team_id"), ("permission",)),
    "rrset": ItemKind(("zone", "owner_name", "rrtype"), ("ttl", "rdata")),
}

# Maps a kind to its items, all taken from the same state of the infrastructure.
Snapshot = Callable[[str], DataFrame]


def current_items(docs: DataFrame, kind: str) -> DataFrame:
    """Return the fields and ``doc_seq`` of the latest valid document for each item of ``kind``."""
    return latest_parsed(_parse_kind(docs, kind), kind)


def snapshot_as_of(docs: DataFrame, doc_seq: int | None = None) -> Snapshot:
    """Return a point-in-time snapshot as of ``doc_seq`` (inclusive), or the latest by default."""
    docs_as_of = docs if doc_seq is None else docs.where(col("doc_seq") <= doc_seq)
    return partial(current_items, docs_as_of)


def first_snapshot(docs: DataFrame) -> Snapshot:
    """Return a snapshot of the earliest valid version of each item."""
    return lambda kind: _deduplicate_items(
        _parse_kind(docs, kind), kind, asc("doc_seq")
    )


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse documents of all kinds in one pass.

    Parsed fields go in a struct column named after the document's kind. Invalid documents have a
    null ``identity`` and are the only ones to keep their ``body``. Materialize the result before
    filtering it, or predicate pushdown duplicates the parsing expressions in the filter.
    """
    kind = col("doc_kind")
    struct_cols = (
        when(kind == name, parse_json_object("body", spec.schema)).alias(name)
        for name, spec in KINDS.items()
    )
    parsed = docs.select("doc_seq", "doc_kind", "body", *struct_cols)
    keyed = parsed.withColumn("identity", coalesce(*map(_identity_key, KINDS)))
    return keyed.withColumn("body", when(col("identity").isNull(), col("body")))


def latest_parsed(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the latest version of each item of ``kind`` from already parsed documents."""
    return _deduplicate_items(parsed, kind, desc("doc_seq"))


def classify_documents(parsed: DataFrame) -> DataFrame:
    """Return each document's ``outcome`` and, for valid documents, the item's ``current_seq``."""
    item_key = ["doc_kind", "identity"]
    is_valid = col("identity").isNotNull()
    valid = parsed.where(is_valid)
    refetched = (
        valid.groupBy(*item_key)
        .agg(F.max("doc_seq").alias("latest"), count("*").alias("versions"))
        .where(col("versions") > 1)
    )
    outcome = when(col("latest") > col("doc_seq"), "superseded").otherwise("current")
    classified = lookup_join(valid, refetched, item_key, "left").select(
        "doc_seq",
        "doc_kind",
        outcome.alias("outcome"),
        coalesce("latest", "doc_seq").alias("current_seq"),
    )
    invalid = parsed.where(~is_valid).select(
        "doc_seq", "doc_kind", lit("invalid"), lit(None)
    )
    return classified.union(invalid)


def detect_item_changes(docs: DataFrame) -> DataFrame:
    """Return the items that differ between their last two versions, with the changed fields."""

    def build_field_map(kind: str) -> Column:
        json_values = (to_json(array(col(kind)[name])) for name in KINDS[kind].members)
        return map_from_arrays(lit(list(KINDS[kind].members)), array(*json_values))

    item_key = ["doc_kind", "identity"]
    field_map = coalesce(
        *(when(col("doc_kind") == kind, build_field_map(kind)) for kind in KINDS)
    )
    parsed = materialize(parse_documents(docs))
    versions = parsed.dropna(subset="identity").select(
        *item_key, "doc_seq", field_map.alias("now")
    )
    window = Window.partitionBy(*item_key).orderBy("row_no")
    changed_fields = map_filter("now", lambda name, value: value != col("before")[name])
    return (
        top_per_group(versions, item_key, [desc("doc_seq")], 2)
        .withColumn("before", lead("now").over(window))
        .select(
            *item_key,
            lead("doc_seq").over(window).alias("previous_seq"),
            col("doc_seq").alias("current_seq"),
            map_keys(changed_fields).alias("changed_members"),
        )
        .where(size("changed_members") > 0)
    )


def _parse_kind(docs: DataFrame, kind: str) -> DataFrame:
    kind_docs = docs.where(col("doc_kind") == kind)
    return kind_docs.withColumn(
        kind, once(parse_json_object("body", KINDS[kind].schema))
    )


def _deduplicate_items(parsed: DataFrame, kind: str, order_by: Column) -> DataFrame:
    key_cols = list(KINDS[kind].identity)
    items = parsed.where(col("doc_kind") == kind).select(f"`{kind}`.*", "doc_seq")
    return top_per_group(items.dropna(subset=key_cols), key_cols, [order_by], 1).drop(
        "row_no"
    )


def _identity_key(kind: str) -> Column:
    values = array(*(col(kind)[name].cast("string") for name in KINDS[kind].identity))
    return when(forall(values, isnotnull), values)
