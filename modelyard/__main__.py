"""Entry point for ``python -m modelyard``."""

import sys

from modelyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
