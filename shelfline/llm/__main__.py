"""Command-line interface for the corpus jobs: ``python -m shelfline.llm JOB DATA_DIR [options]``."""

import sys

from shelfline.cli import main
from shelfline.jobs import get_module_jobs
from shelfline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
