"""Lets `python -m kerbflow.llm` and spark-submit list and run the corpus jobs."""

from kerbflow.cli import main
from kerbflow.llm import queries
from kerbflow.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
