"""CLI entry point for ``python -m tradelens`` and ``spark-submit``."""

from tradelens.cli import main

if __name__ == "__main__":
    main()
