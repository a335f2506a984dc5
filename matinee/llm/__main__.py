"""Command-line entry point for the corpus queries: ``python -m matinee.llm JOB --data DIR``."""

from matinee.cli import main
from matinee.llm import queries

main(modules=[queries])
