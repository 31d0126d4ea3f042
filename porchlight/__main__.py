"""Entry point for ``python -m porchlight`` and for ``spark-submit``."""

from porchlight.cli import main

main()
