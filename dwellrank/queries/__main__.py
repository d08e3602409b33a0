"""List or run the predefined queries with ``python -m dwellrank.queries``."""

import sys

from dwellrank.queries.cli import main

if __name__ == "__main__":
    sys.exit(main())
