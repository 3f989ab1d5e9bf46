"""Command-line interface: ``python -m jobtrail.llm JOB --input FOLDER [--output FOLDER] [job options]``."""

from jobtrail.cli import main
from jobtrail.llm import jobs
from jobtrail.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
