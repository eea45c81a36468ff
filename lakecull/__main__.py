"""Entry point for ``python -m lakecull`` and for ``spark-submit``."""

import sys

from lakecull.cli import main

if __name__ == "__main__":
    sys.exit(main())
