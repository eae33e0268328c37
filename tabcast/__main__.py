"""Entry point for ``python -m tabcast`` and ``spark-submit``."""

from tabcast.cli import main

if __name__ == "__main__":
    main()
