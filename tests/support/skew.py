"""A switch that sends small inputs down the paths for skewed and large ones."""

from __future__ import annotations

from unittest.mock import patch

from aislemill.operators import groups


def everything_hot():
    """A context in which every group of a few rows is hot and no table is small enough to broadcast."""
    return patch.multiple(
        groups,
        SAMPLE_FRACTION=1.0,
        MIN_HOT_ROWS=3,
        HOT_TASK_SHARE=0.0,
        BROADCAST_BYTES=-1,
    )
