"""Entry point for ``python -m liftledger`` and ``spark-submit``."""

from liftledger.cli import main

if __name__ == "__main__":
    main()
