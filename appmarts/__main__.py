"""CLI entry point for ``python -m appmarts`` and ``spark-submit``."""

from appmarts.cli import main

if __name__ == "__main__":
    main()
