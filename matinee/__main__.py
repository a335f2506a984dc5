"""Entry point for ``python -m matinee`` and ``spark-submit``."""

from matinee.cli import main

main()
