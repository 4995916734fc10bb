"""Reference SQL definitions of the queries (DuckDB dialect), for documentation and testing.

No job runs these definitions, and they favour readability over scalability. Each selects from the
input tables and from the other definitions listed in its `-- uses:` line. An entry of the form
`definition as table` substitutes a definition for an input table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query `name` has a reference SQL definition."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Build a single SQL statement over the input tables that is equivalent to the query `name`."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text()
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            ctes |= _load_sql_with_dependencies(dependency) | (
                {alias: f"SELECT * FROM {dependency}\n"} if alias else {}
            )
    return ctes | {name: sql}
