"""Entry point for ``python -m queuecast`` and ``spark-submit``."""

from queuecast.cli import main

if __name__ == "__main__":
    main()
