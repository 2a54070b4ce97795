"""CLI entry point. Run with ``python -m cardpulse`` or pass this file to ``spark-submit``."""

import sys

from cardpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
