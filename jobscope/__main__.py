"""Run ``python -m jobscope``: see ``jobscope.cli``."""

import sys

from jobscope.cli import main

sys.exit(main())
