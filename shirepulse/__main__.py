"""CLI entry point for ``python -m shirepulse`` and ``spark-submit``."""

import sys

from shirepulse.cli import main

sys.exit(main())
