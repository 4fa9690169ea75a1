"""CLI entry point for ``python -m ridemill`` and ``spark-submit``."""

from ridemill.cli import main

if __name__ == "__main__":
    main()
