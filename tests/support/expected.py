"""Map each job with an exact result to the reference implementation that computes its rows without Spark."""

from __future__ import annotations

from aislemill import jobs
from tests.support import (
    expected_crawl,
    expected_extract,
    expected_history,
    expected_loads,
    expected_steps,
)

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (
        expected_crawl,
        expected_extract,
        expected_history,
        expected_loads,
        expected_steps,
    )
    for name in jobs.JOBS
    if hasattr(module, name)
}
