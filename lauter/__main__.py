"""CLI entry point for `python -m lauter` and spark-submit."""

import sys

from lauter.cli import main

if __name__ == "__main__":
    sys.exit(main())
