"""Reference queries in DuckDB SQL that the tests use to cross-check job results.

The queries live in ``sql`` directories next to the jobs and read the input tables by name. An ``{{other}}``
placeholder expands to the query in ``other.sql``.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_crosscheck_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding placeholders into subqueries."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_crosscheck_sql(match[1])})", template
    )
