"""CLI entry point for ``python -m tallyline.llm``."""

from tallyline.llm.cli import main

if __name__ == "__main__":
    main()
