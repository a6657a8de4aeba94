"""CLI entry point for ``python -m jobmart`` and ``spark-submit``."""

from jobmart.cli import main

if __name__ == "__main__":
    main()
