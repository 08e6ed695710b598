"""Entry point for ``python -m quartermill.llm`` and for ``spark-submit``."""

from quartermill.llm.cli import main

if __name__ == "__main__":
    main()
