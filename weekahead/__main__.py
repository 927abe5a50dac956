"""Entry point for ``python -m weekahead`` and ``spark-submit``."""

import sys

from weekahead.cli import main

if __name__ == "__main__":
    sys.exit(main())
