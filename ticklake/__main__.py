"""CLI entry point for ``python -m ticklake`` and ``spark-submit``."""

from ticklake.cli import main

if __name__ == "__main__":
    main()
