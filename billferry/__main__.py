"""Entry point for ``python -m billferry`` and ``spark-submit``."""

from billferry.cli import main

if __name__ == "__main__":
    main()
