"""A small, crash-safe JSON commit marker that records which files make up a table."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from aislemill.storage import Location


class CommitMarker:
    """Two marker files in a table's folder, written alternately so the last valid one survives a crash.

    Attributes:
        content: The latest valid marker's content, or empty if the table was never committed.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._files = [
            Location(spark, f"{table_path}/_commit_{slot}.json") for slot in (0, 1)
        ]
        markers = [_read_marker(file) for file in self._files if file.exists()]
        self.content: dict[str, Any] = max(
            markers, key=lambda marker: marker.get("version", -1), default={}
        )

    def commit(self, **content: Any) -> None:
        """Write ``content`` as the next version of the marker."""
        version = self.content.get("version", -1) + 1
        marker = {**content, "version": version}
        self._files[version % 2].write_text(json.dumps(marker))
        self.content = marker


def _read_marker(file: Location) -> dict[str, Any]:
    try:
        return json.loads(file.read_text())
    except json.JSONDecodeError:
        return {}
