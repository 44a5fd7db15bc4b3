"""CLI entry point for `python -m cardiosift` and `spark-submit`."""

import sys

from cardiosift.cli import main

if __name__ == "__main__":
    sys.exit(main())
