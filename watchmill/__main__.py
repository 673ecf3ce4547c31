"""Entry point for running one of the five batch jobs with ``python -m watchmill`` or ``spark-submit``."""

import sys

from watchmill.cli.jobs import main

if __name__ == "__main__":
    sys.exit(main())
