"""CLI entry point for `python -m hireforge` and `spark-submit`."""

import sys

from hireforge.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
