"""Entry point for ``python -m fraudlens`` and for ``spark-submit``."""

from fraudlens.cli import main

if __name__ == "__main__":
    main()
