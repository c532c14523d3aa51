"""CLI entry point for ``python -m kilnbook`` and ``spark-submit``."""

from kilnbook.cli import main

main()
