"""CLI entry point: run ``python -m wearmart`` or pass this file to ``spark-submit``."""

from wearmart.cli import main

if __name__ == "__main__":
    main()
