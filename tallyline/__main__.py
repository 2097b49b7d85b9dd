"""CLI entry point for ``python -m tallyline`` and ``spark-submit``."""

from tallyline.cli import main

if __name__ == "__main__":
    main()
