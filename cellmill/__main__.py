"""Entry point for `python -m cellmill`; this file can also be passed to `spark-submit`."""

import sys

from cellmill.cli import main

sys.exit(main())
