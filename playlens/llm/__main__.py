"""CLI entry point for the corpus jobs. Run ``python -m playlens.llm`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from playlens import cli
from playlens.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus job, print a preview of its report and return the exit code."""
    return cli.main(
        argv,
        cli.build_parser(
            cli.discover_jobs(jobs), "playlens.llm", "Preparing training text on Spark."
        ),
    )


if __name__ == "__main__":
    sys.exit(main())
