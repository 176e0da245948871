"""CLI entry point. Run ``python -m playlens``, or pass this file to ``spark-submit``."""

import sys

from playlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
