"""CLI entry point for ``python -m vanehouse`` and ``spark-submit vanehouse/__main__.py``."""

import sys

from vanehouse.cli import main

sys.exit(main())
