"""Command-line interface for the corpus jobs: ``python -m tillwise.llm JOB DATA_DIR [options]``."""

import sys

from tillwise.cli import discover_jobs, main
from tillwise.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
