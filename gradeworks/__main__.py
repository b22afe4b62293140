"""Run as ``python -m gradeworks``, or pass this file to ``spark-submit``."""

import sys

from gradeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
