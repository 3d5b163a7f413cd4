"""Entry point for ``python -m celeiro`` and ``spark-submit``."""

import sys

from celeiro.cli import main

if __name__ == "__main__":
    sys.exit(main())
