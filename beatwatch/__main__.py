"""CLI entry point for ``python -m beatwatch`` and ``spark-submit``."""

import sys

from beatwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
