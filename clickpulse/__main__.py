"""``python -m clickpulse JOB ROOT``: see ``clickpulse.cli``."""

import sys

from clickpulse.cli import main

sys.exit(main())
