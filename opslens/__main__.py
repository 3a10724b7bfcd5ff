"""Entry point for ``python -m opslens`` and ``spark-submit``."""

import sys

from opslens.cli import main

if __name__ == "__main__":
    sys.exit(main())
