"""CLI entry point for ``python -m cohortwise`` and ``spark-submit``."""

import sys

from cohortwise.cli import main

sys.exit(main())
