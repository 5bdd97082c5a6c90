"""Entry point for `python -m fraudlens` and for `spark-submit`."""

import sys

from fraudlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
