"""CLI entry point for ``python -m evenshelf`` and ``spark-submit``."""

from evenshelf.cli import main

main()
