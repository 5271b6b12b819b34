"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

``sql/<job>.sql`` favors simplicity over scalability, so it serves as both a readable specification and a
correctness check. ``@name`` includes the contents of ``sql/shared/<name>.sql`` or another job's query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"@([a-z_]+)")


def load_statements() -> dict[str, str]:
    """Return a mapping from job name to its SQL statement, with all includes expanded."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: _expand_includes(name) for name in names}


def _expand_includes(name: str) -> str:
    job_file = _SQL_DIR / f"{name}.sql"
    sql = (
        job_file if job_file.is_file() else _SQL_DIR / "shared" / job_file.name
    ).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{_expand_includes(match[1])})", sql)
