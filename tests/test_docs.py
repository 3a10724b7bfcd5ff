"""Check that the documentation covers every query, dataset and CLI option."""

import inspect
import re
from pathlib import Path

from opslens.cli.commands import COMMANDS
from opslens.cli.options import OPTION_HELP
from opslens.queries import named_queries
from opslens.schemas import DATASET_SCHEMAS

DOCS_DIR = Path(__file__).parent.parent / "docs"


def read_first_column(filename):
    return re.findall(
        r"^\| `(\w+)` \|", (DOCS_DIR / filename).read_text(), re.MULTILINE
    )


def test_every_query_is_documented():
    assert read_first_column("queries.md") == list(named_queries())


def test_every_dataset_is_documented():
    assert read_first_column("data.md") == list(DATASET_SCHEMAS)


def test_every_option_has_help_text():
    parameters = {
        name for command in COMMANDS for name in inspect.signature(command).parameters
    }
    assert set(OPTION_HELP) == parameters - {"spark"}
