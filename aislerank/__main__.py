"""Entry point for ``python -m aislerank`` and ``spark-submit``."""

from aislerank.cli import main

if __name__ == "__main__":
    main()
