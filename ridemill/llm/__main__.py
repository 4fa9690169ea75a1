"""CLI entry point for ``python -m ridemill.llm`` and ``spark-submit``."""

from ridemill.llm.cli import main

if __name__ == "__main__":
    main()
