"""CLI entry point for ``python -m shoalmark`` and ``spark-submit``."""

import sys

from shoalmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
