"""Run a corpus job from the command line: ``python -m tillhouse.llm JOB SOURCE [options]``."""

from tillhouse import cli
from tillhouse.jobs import discover_jobs
from tillhouse.llm import queries

cli.main(jobs=discover_jobs(queries))
