"""Entry point for ``python -m eventweir`` and ``spark-submit``."""

import sys

from eventweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
