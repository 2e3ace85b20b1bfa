"""Entry point for ``python -m apronworks`` and for spark-submit."""

import sys

from apronworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
