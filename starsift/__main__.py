"""CLI entry point for ``python -m starsift``, also usable as the ``spark-submit`` application file."""

import sys

from starsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
