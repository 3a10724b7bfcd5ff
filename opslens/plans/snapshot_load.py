"""Load raw API documents into one typed table per document kind, for use by the audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.operators.snapshots import (
    KINDS,
    classify_documents,
    latest_parsed,
    parse_documents,
)
from opslens.sinks.tables import write_tables
from opslens.sources.tables import read_table
from opslens.workspace import materialize


def load_snapshot(docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Overwrite the snapshot in ``snapshot_dir`` and return each document's load status.

    Current items are written to ``items/<kind>``, and invalid documents to ``quarantine``.
    """
    parsed_docs = materialize(parse_documents(docs))
    tables = {
        f"{snapshot_dir}/items/{kind}": latest_parsed(parsed_docs, kind)
        for kind in KINDS
    }
    invalid_docs = parsed_docs.where(col("identity").isNull())
    tables[f"{snapshot_dir}/quarantine"] = invalid_docs.select(
        "doc_seq", "doc_kind", "body"
    )
    write_tables(tables, "overwrite")
    return classify_documents(parsed_docs)


def read_snapshot(spark: SparkSession, snapshot_dir: str, kind: str) -> DataFrame:
    """Read the current items of one kind, as written by :func:`load_snapshot`."""
    return read_table(
        spark, f"{snapshot_dir}/items/{kind}", f"{KINDS[kind].schema}, doc_seq bigint"
    )
