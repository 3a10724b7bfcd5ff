"""Write the lines rejected by all three loaders to a single quarantine table."""

from pyspark.sql import DataFrame

from opslens.operators.captures import capture_screen
from opslens.operators.cdn_parsing import cdn_screen
from opslens.operators.lb_parsing import lb_screen
from opslens.operators.screening import union_rejected_lines
from opslens.sinks.tables import store


def quarantine_lines(
    lb_lines: DataFrame,
    cdn_lines: DataFrame,
    capture_lines: DataFrame,
    path: str,
    mode: str = "error",
) -> DataFrame:
    """Store the rejected lines with their feed and reason, and return the stored table."""
    feeds = {
        "lb": lb_screen(lb_lines),
        "cdn": cdn_screen(cdn_lines),
        "capture": capture_screen(capture_lines),
    }
    return store(union_rejected_lines(feeds), path, mode, partition_by=["feed"])
