"""Entry point for ``python -m marginbook`` and ``spark-submit``."""

import sys

from marginbook.cli import main

sys.exit(main())
