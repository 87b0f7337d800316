"""CLI entry point for ``python -m dropvault`` and spark-submit."""

import sys

from dropvault.cli import main

sys.exit(main())
