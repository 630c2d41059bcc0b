"""CLI entry point for ``python -m flowlake`` and ``spark-submit``."""

from flowlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
