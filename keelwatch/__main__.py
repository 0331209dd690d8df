"""Entry point for `python -m keelwatch` and `spark-submit`."""

import sys

from keelwatch.cli import main

sys.exit(main())
