"""CLI entry point for ``python -m flowlake.llm``."""

from flowlake.llm.cli import main

if __name__ == "__main__":
    main()
