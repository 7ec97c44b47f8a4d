"""CLI entry point for ``python -m turnpoint`` and ``spark-submit``."""

from turnpoint.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
