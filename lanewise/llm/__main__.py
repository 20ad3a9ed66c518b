"""Entry point for running the corpus operators with ``python -m lanewise.llm``."""

from lanewise.llm import cli

cli.main()
