"""CLI entry point for ``python -m rollgap`` and ``spark-submit``."""

from rollgap.cli import main

if __name__ == "__main__":
    main()
