"""Entry point for ``python -m changequay`` and ``spark-submit``."""

from changequay.cli import run

if __name__ == "__main__":
    run()
