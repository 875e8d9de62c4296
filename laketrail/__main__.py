"""Entry point for ``python -m laketrail``."""

import sys

from laketrail.cli.main import main

sys.exit(main())
