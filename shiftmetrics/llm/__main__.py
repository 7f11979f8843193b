"""Entry point for the corpus CLI, run with ``python -m shiftmetrics.llm`` or ``spark-submit``."""

from shiftmetrics.llm.cli import main

if __name__ == "__main__":
    main()
