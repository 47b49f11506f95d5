"""CLI entry point for ``python -m aislemill`` and spark-submit."""

import sys

from aislemill.cli import main

sys.exit(main())
