"""CLI entry point. Run ``python -m tiffin`` or pass this file to ``spark-submit``."""

import sys

from tiffin.cli import main

if __name__ == "__main__":
    sys.exit(main())
