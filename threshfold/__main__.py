"""Run a job from the command line: ``python -m threshfold <job> --help``."""

import sys

from threshfold.cli import main

sys.exit(main())
