"""Entry point for ``python -m newsmill``."""

import sys

from newsmill.cli import main

sys.exit(main())
