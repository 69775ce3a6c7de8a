"""Entry point for ``python -m lastro`` and ``spark-submit``."""

import sys

from lastro.cli import main

sys.exit(main())
