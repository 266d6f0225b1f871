"""Entry point for ``python -m newsieve`` and ``spark-submit``."""

import sys

from newsieve.cli import main

sys.exit(main())
