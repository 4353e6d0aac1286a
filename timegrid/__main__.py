"""CLI entry point for ``python -m timegrid`` and ``spark-submit timegrid/__main__.py``."""

from timegrid.cli import main

if __name__ == "__main__":
    main()
