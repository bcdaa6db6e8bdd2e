"""CLI entry point for the corpus jobs: ``python -m spendlens.llm --help``."""

from spendlens.cli import main
from spendlens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
