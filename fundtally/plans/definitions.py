"""Independent reference implementations of the queries in DuckDB SQL, used by tests to verify results.

`sql/<name>.sql` selects from the store's tables. A first line of `-- uses: a, b` declares
dependencies on `a.sql` and `b.sql`, so it can also select from their results.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def build_sql_definition(query_name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for `query_name`, with its dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(name: str) -> None:
        if name not in sql_by_name:
            candidates = [
                directory / f"{name}.sql" for directory in (*extra_dirs, SQL_FOLDER)
            ]
            sql = next(filter(Path.exists, candidates), candidates[-1]).read_text(
                encoding="utf-8"
            )
            for dependencies in re.findall(r"\A-- uses: (.+)", sql):
                for dependency in dependencies.split(", "):
                    load_with_dependencies(dependency)
            sql_by_name[name] = sql

    load_with_dependencies(query_name)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in sql_by_name.items())
    return f"WITH {ctes}\nSELECT * FROM {query_name}"
