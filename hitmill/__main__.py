"""CLI entry point for `python -m hitmill` and `spark-submit`."""

import sys

from hitmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
