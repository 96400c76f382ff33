"""Entry point for ``python -m tallymart.llm`` and for spark-submit."""

from tallymart.llm.cli import main

main()
