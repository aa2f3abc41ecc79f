"""Entry point for ``python -m deedmart`` and ``spark-submit``."""

import sys

from deedmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
