"""Entry point for ``python -m quartermill`` and for ``spark-submit``."""

from quartermill.cli import main

if __name__ == "__main__":
    main()
