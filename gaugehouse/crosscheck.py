"""Reference SQL for cross-checking job and report results on DuckDB.

Each query is stored in a ``sql`` directory next to the code it checks. The queries are written for
clarity rather than scale, and expect the snapshot's tables as views and UTC as the time zone.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding each ``{{other}}`` include into a subquery."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
