"""Run as ``python -m tillvoice``, or pass this file to ``spark-submit``."""

import sys

from tillvoice.cli import main

sys.exit(main())
