"""Entry point for running the reports with `python -m dialtally` or `spark-submit`."""

import sys

from dialtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
