"""Command-line entry point for the corpus jobs: ``python -m threshfold.llm``."""

import sys

from threshfold.cli import main
from threshfold.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
