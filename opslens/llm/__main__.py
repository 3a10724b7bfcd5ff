"""Entry point for ``python -m opslens.llm`` and ``spark-submit``."""

import sys

from opslens.cli import main
from opslens.llm.commands import PROGRAM

if __name__ == "__main__":
    sys.exit(main(program=PROGRAM))
