"""CLI entry point for `python -m coinsift` and spark-submit."""

from coinsift.cli import main

if __name__ == "__main__":
    main()
