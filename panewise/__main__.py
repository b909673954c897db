"""Entry point for ``python -m panewise`` and ``spark-submit``."""

from panewise.cli import main

if __name__ == "__main__":
    main()
