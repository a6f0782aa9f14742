"""Independent DuckDB reference SQL that computes each query's expected result from a snapshot.

Each file in ``sql`` holds one statement. ``{{name}}`` includes another file as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_expected_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return the reference SQL for ``name``, recursively expanding placeholders into subqueries."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
