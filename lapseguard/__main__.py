"""CLI entry point for `python -m lapseguard` and `spark-submit`."""

from lapseguard.cli import main

if __name__ == "__main__":
    main()
