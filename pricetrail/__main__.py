"""Entry point for ``python -m pricetrail`` and ``spark-submit``."""

import sys

from pricetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
