"""Entry point for ``python -m tallymart`` and for spark-submit."""

import sys

from tallymart.cli import main

sys.exit(main())
