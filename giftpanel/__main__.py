"""Entry point for ``python -m giftpanel`` and for ``spark-submit``."""

import sys

from giftpanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
