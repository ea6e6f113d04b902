"""``python -m eventide``: see ``eventide.cli``."""

import sys

from eventide.cli import main

sys.exit(main())
