"""Help text for CLI options, shared by all commands that use the same option name."""

OPTION_HELP = {
    "admin_team": "the team that keeps its admin rights; without it, none are lowered",
    "allow_absent": "go on even if the table lacks some of the rows",
    "archive": "the folder of the archive",
    "as_of": "the clock, in ISO format and UTC unless it names a zone; by default now",
    "block_bytes": "how many bytes of a file one digest covers",
    "catalog": "the table of listed metrics",
    "cells": "the table of cells",
    "check_only": "compare the trees without copying",
    "cidr": "the IPv4 range that makes a group open",
    "compact": "fold the pending edits into the base of the table",
    "contains": "keep only the requests that have this text, in exact case",
    "data_dir": "the folder of datasets",
    "day": "a source row's date: a SQL expression, or three columns as YEAR,MONTH,DAY",
    "days": "read the files whose name holds one of these dates",
    "db_password": "the password for the database; best set in the environment",
    "db_user": "the user for the database",
    "delete_pattern": "a Java regular expression for the row keys to delete",
    "delete_suspects": "delete the suspect rows too",
    "docs": "the table of raw API documents",
    "dry_run": "show the plan and change nothing",
    "edits": "the table of puts and deletes",
    "end": "the last day, inclusive",
    "every": 'the time between batches, like "1 minute"; without it, stop when caught up',
    "exclude": "buckets to leave out, even if they are included",
    "expected_pattern": "a Java regular expression; row keys that lack it are suspect",
    "faults_path": "where to append the files that cannot be read, instead of failing",
    "feed": "the kind of log: lb or cdn",
    "feeds": "the trees or files to audit, each as lb=PATH or cdn=PATH",
    "glob": "read the files whose name fits this pattern",
    "headers": "the headers to keep, in exact case; by default all",
    "hold": "the name of the hold; using it again replaces that hold",
    "hour_label": "export only the rows whose key ends in this text and an hour of ten digits",
    "ignore_case": "group text regardless of case and trailing spaces",
    "inbox": "the folder in which files arrive",
    "include": "the buckets to report on; by default all",
    "jdbc_url": "the database that holds the table; Spark needs its JDBC connector",
    "job": "the name of the streaming job",
    "key_id": "look up this access key only",
    "kind": "summary, details or full",
    "late_limit": 'ignore rows that are later than this, like "3 days", to bound the state',
    "lift": "the hold to end; its days leave with the next upkeep",
    "manifest": "the folder of the archive's digests, which must lie outside it",
    "mapping": "a JSON list of columns: name, family, qualifier, and perhaps data_type and pattern",
    "name": "the name of the query",
    "namespace": "the namespace to scan",
    "new_topic": "a topic to add to the selected repositories",
    "objects": "the table that lists the objects",
    "org": "the organisation",
    "output": "where to write the result",
    "overwrite": "replace an existing report",
    "page_size": "the entries in one page of a listing",
    "partition_col": "the date column by which the table is partitioned",
    "per_run": "give totals per audit and run instead of a row per finding",
    "percent": "the share of the keys to scan",
    "permission": "pull, push or admin",
    "points": "the table of metric samples",
    "records": "the table of key-value records",
    "region": "check this region only",
    "rejected_path": "where to append the lines that cannot be parsed",
    "replicas": "other copies of the archive to take sound blocks from, cheapest first",
    "report_path": "where to write the CSV report",
    "retention_days": "archive the days that lie more than this many back",
    "retraction": "the name of this retraction; repeating one under its name changes nothing",
    "roots": "the folders to list, each as one bucket",
    "row_keys": "read only these rows",
    "rules": "the table of bucket_name, key_prefix, min_age_days and target_class",
    "run_id": "the name of this run; one that was merged before changes nothing",
    "set_name": "the set to scan",
    "small_file_bytes": "merge the files of a day that are smaller than this",
    "snapshot": "the folder of the typed API snapshot",
    "source": "what to read from",
    "sources": "log files, folders, globs or name prefixes",
    "start": "the first day",
    "state_partitions": "how many tasks hold a stream's state; fixed at its first start",
    "statement": "the SQL to run",
    "table": "the stored table",
    "tables": "the tables that the statement uses, each as NAME=PATH or NAME=catalog:TABLE",
    "target": "the folder to copy into",
    "target_host": "the host that the calls are addressed to",
    "team": "the team that is given access",
    "threshold_s": "expire the records that have fewer seconds left than this",
    "topic": "the topic that selects the repositories",
    "traces": "the table of HTTP traces",
    "trust_cut": "also load the whole lines whose checksum was cut off with the end of the file",
    "until": "the last day on which the hold lasts",
    "up_to_seq": "use only the documents that were fetched up to this doc_seq",
}
