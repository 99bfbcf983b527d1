"""Reference implementations of the jobs in DuckDB SQL over the same tables, for testing.

Each ``<job>.sql`` is one statement. Files that start with an underscore define shared CTEs
for the cleaned inputs.
"""

import re
from importlib import resources


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name, each including the shared CTEs it references."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }
    shared_ctes = {
        name[1:]: sql for name, sql in sql_by_name.items() if name.startswith("_")
    }

    def resolve_ctes(sql: str) -> str:
        ctes = [
            f"{name} AS ({resolve_ctes(shared_ctes[name])})"
            for name in shared_ctes
            if re.search(rf"\b{name}\b", sql)
        ]
        return f"WITH {', '.join(ctes)}\nSELECT * FROM ({sql})" if ctes else sql

    return {
        name: resolve_ctes(sql)
        for name, sql in sql_by_name.items()
        if not name.startswith("_")
    }
