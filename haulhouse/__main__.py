"""CLI entry point. Run with ``python -m haulhouse`` or pass this file to ``spark-submit``."""

from haulhouse.cli import main

if __name__ == "__main__":
    main()
