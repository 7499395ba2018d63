"""Entry point for ``python -m ledgersift.llm``."""

from ledgersift.llm.cli import main

main()
