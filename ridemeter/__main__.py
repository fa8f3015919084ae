"""CLI entry point for ``python -m ridemeter`` and ``spark-submit``."""

from ridemeter.cli import main

if __name__ == "__main__":
    main()
