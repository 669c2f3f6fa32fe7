"""Entry point for ``python -m debitwatch`` and ``spark-submit``."""

from debitwatch.cli import main

main()
