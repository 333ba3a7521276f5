"""CLI entry point for `python -m ludomart` and spark-submit."""

from ludomart.cli import main

main()
