"""Entry point for ``python -m levybook`` and ``spark-submit``."""

import sys

from levybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
