"""Entry point for `python -m gridgauge` and spark-submit."""

import sys

from gridgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
