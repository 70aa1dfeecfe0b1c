"""Entry point for ``python -m tallyport``. This file can also be passed to ``spark-submit``."""

import sys

from tallyport.cli import main

sys.exit(main())
