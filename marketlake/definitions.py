"""Reference SQL queries for the jobs, in the DuckDB dialect.

Each `.sql` file sits next to the code it specifies and is a naive implementation, not tuned for skew
or shuffles. Tests compare the Spark results against it. `{{name}}` references another file's query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_query(name: str) -> str:
    """Load the query in `<name>.sql` and expand its references."""
    return expand_query_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_query_references(sql: str) -> str:
    """Inline each `{{name}}` reference in `sql` as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", sql)
