"""Entry point for ``python -m tastegrid`` and ``spark-submit``."""

import sys

from tastegrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
