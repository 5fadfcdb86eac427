"""Entry point for ``python -m larder`` and for ``spark-submit``."""

from larder.cli import main

if __name__ == "__main__":
    main()
