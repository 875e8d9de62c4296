"""Entry point for spark-submit: ``spark-submit scripts/submit.py <command> ...``."""

import sys

from laketrail.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
