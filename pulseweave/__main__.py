"""CLI entry point for ``python -m pulseweave`` and ``spark-submit``."""

import sys

from pulseweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
