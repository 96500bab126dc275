"""Entry point for `python -m wearwatch`. This file can also be passed to spark-submit."""

import sys

from wearwatch.cli import main

sys.exit(main())
