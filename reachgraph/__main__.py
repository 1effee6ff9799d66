"""CLI entry point for ``python -m reachgraph`` and ``spark-submit``."""

from reachgraph.cli import main

if __name__ == "__main__":
    main()
