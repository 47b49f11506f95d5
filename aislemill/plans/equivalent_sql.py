"""Reference DuckDB queries that the tests compare report output against.

Each query is stored next to its report as ``<report>.sql``. It can include a shared fragment
``_<fragment>.sql`` with ``{{fragment}}``, or with ``{{fragment:column}}`` if the fragment is an
expression parameterized by ``{{value}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)(?::([\w.]+))?\}\}")


def equivalent_sql() -> dict[str, str]:
    """Return the reference queries by report name. They read views named after the input tables."""
    package_dir = Path(__file__).parents[1]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(package_dir.rglob("*.sql"))
    }

    def expand_fragment(placeholder: re.Match[str]) -> str:
        name, column = placeholder.groups("")
        return f"({_PLACEHOLDER_PATTERN.sub(expand_fragment, sql_by_name[f'_{name}'].replace('{{value}}', column))})"

    report_queries = {
        name: sql for name, sql in sql_by_name.items() if not name.startswith("_")
    }
    return {
        name: _PLACEHOLDER_PATTERN.sub(expand_fragment, sql)
        for name, sql in report_queries.items()
    }
