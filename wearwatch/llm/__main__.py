"""Run any corpus job by name from the command line."""

import sys

from wearwatch.cli import find_module_jobs, main
from wearwatch.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=find_module_jobs(jobs)))
