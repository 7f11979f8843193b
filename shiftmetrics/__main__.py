"""Entry point for ``python -m shiftmetrics`` and ``spark-submit``."""

from shiftmetrics.cli import main

if __name__ == "__main__":
    main()
