"""Entry point for `python -m cardlake` and spark-submit."""

import sys

from cardlake.cli import main

sys.exit(main())
