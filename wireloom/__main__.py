"""Entry point for ``python -m wireloom`` and ``spark-submit``."""

from wireloom.cli.main import main

if __name__ == "__main__":
    main()
