"""Render the DuckDB SQL that serves as an independent reference implementation of each query.

Each file contains one statement. A leading ``-- uses: a, b`` line lists the files it depends on,
which become CTEs. The ``{time:column}`` and ``{number:column}`` macros expand to shared
expressions for parsing timestamp and numeric strings.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_SNIPPETS = {
    "time": (
        r"CASE WHEN regexp_full_match(@, '\s*\d{4}(-\d\d(-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        r"(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?)?\s*') AND NOT regexp_matches(@, '^\s*0000') THEN "
        r"try_cast(left(regexp_extract(@, '\d{4}(-\d\d){0,2}') || '-01-01', 10)"
        r" || regexp_extract(@, '[T ]\d\d:\d\d:\d\d(\.\d{1,6})?') AS TIMESTAMP) END"
    ),
    "number": (
        r"CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        r" AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"
    ),
}


def render_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Render ``name`` as standalone SQL, resolving files from ``folder``, then ``SQL_FOLDER``."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        path = folder / f"{cte_name}.sql"
        sql = (path if path.exists() else SQL_FOLDER / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{(time|number):([\w.]+)\}",
            lambda m: _SNIPPETS[m[1]].replace("@", m[2]),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
