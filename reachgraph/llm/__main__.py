"""Lets the corpus operators run as ``python -m reachgraph.llm``."""

from reachgraph.llm.cli import main

if __name__ == "__main__":
    main()
