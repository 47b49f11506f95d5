"""Small constant lookup tables as column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, string>"), key
    )
