"""CLI entry point for running the corpus jobs with ``python -m tallyhouse.llm``."""

from tallyhouse.cli import main
from tallyhouse.jobs import find_jobs_in_modules
from tallyhouse.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules(queries))
