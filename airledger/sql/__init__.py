"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark jobs.

Each query has a file of the same name in the ``sql`` directory next to its code. A first line such
as ``-- uses: raw_text, staged`` prepends those shared CTEs from this directory.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all reference SQL files, keyed by query name."""
    return {
        path.stem: path
        for path in sorted(_SHARED_SQL_DIR.parent.glob("*/**/sql/*.sql"))
    }


def statement(query_name: str) -> str:
    """Return the complete SQL for a query. It expects views named after the input tables."""
    sql = find_sql_files()[query_name].read_text()
    header = re.match(r"-- uses: (.*)\n", sql)
    if not header:
        return sql
    ctes = ",\n".join(
        (_SHARED_SQL_DIR / f"{cte}.sql").read_text() for cte in header[1].split(", ")
    )
    return f"WITH {ctes}SELECT * FROM (\n{sql[header.end() :]})"
