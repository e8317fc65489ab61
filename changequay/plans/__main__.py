"""Entry point for ``python -m changequay.plans`` and ``spark-submit``."""

from changequay.plans.cli import main

if __name__ == "__main__":
    main()
