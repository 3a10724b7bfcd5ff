"""Build a list of calls to replay from files of captured requests. No requests are sent."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.operators.captures import capture_screen, is_get, with_request_fields
from opslens.sinks.ledger import FILES_PER_BATCH, CheckpointedOutput
from opslens.sources.lines import (
    list_log_files,
    build_name_glob,
    read_gzip_files,
    filter_non_empty_files,
)
from opslens.workspace import ScratchSpace

REPLAY_CALL_SCHEMA = (
    "source_file string, uri string, url string, headers map<string, string>"
)


def build_replay_list(
    spark: SparkSession,
    root: str,
    folder: str,
    target: str,
    *,
    days: Iterable[date] | None = None,
    glob: str | None = None,
    contains: str | None = None,
    header_allow: Sequence[str] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> CheckpointedOutput:
    """Convert the GET requests in gzip files under ``root`` into calls to the host ``target``.

    Only files whose name contains one of ``days`` or matches ``glob`` are read, and only requests
    with the substring ``contains`` are included. Processed files are checkpointed in ``folder``
    and skipped on a rerun.
    """
    if not target:
        raise ValueError("a target host is required")

    def process_batch(files: DataFrame) -> DataFrame:
        calls = with_request_fields(
            capture_screen(read_gzip_files(files)), target, header_allow
        )
        should_replay = is_get() & col("request").contains(contains or "")
        return calls.where(should_replay | col("reason").isNotNull())

    output = CheckpointedOutput(spark, folder, REPLAY_CALL_SCHEMA)
    name_glob = build_name_glob(glob, days)
    with ScratchSpace() as scratch:
        files = list_log_files(
            spark, [root], name_glob=name_glob, root=root, scratch=scratch
        )
        output.run(filter_non_empty_files(files), process_batch, files_per_batch)
    return output
