"""Entry point for ``python -m lexmine`` and ``spark-submit``."""

import sys

from lexmine.cli import main

sys.exit(main())
