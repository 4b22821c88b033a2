"""Entry point for ``python -m genemelt`` and ``spark-submit``."""

from genemelt.cli import main

if __name__ == "__main__":
    main()
