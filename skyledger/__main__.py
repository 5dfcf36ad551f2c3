"""Entry point for ``python -m skyledger`` and ``spark-submit``."""

from skyledger.cli import console

if __name__ == "__main__":
    console()
