"""Entry point for the nightly job. Run ``python -m dwellrank`` or pass this file to ``spark-submit``."""

import sys

from dwellrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
