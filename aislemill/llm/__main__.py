"""Run a corpus job by name: ``python -m aislemill.llm toxicity_scores --input DIR --output DIR``."""

from __future__ import annotations

import argparse

from aislemill.cli import add_job_arguments, run_job
from aislemill.llm.jobs import JOBS

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="aislemill.llm", description=f"Run one of: {', '.join(JOBS)}."
    )
    add_job_arguments(parser, JOBS)
    options = parser.parse_args()
    run_job(JOBS[options.job], options.input, options.output)
