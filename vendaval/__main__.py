"""CLI entry point for `python -m vendaval` and `spark-submit`."""

import sys

from vendaval.cli import main

sys.exit(main())
