"""Reference DuckDB SQL for each result, serving as a readable definition and an independent test.

The queries are the ``sql/<name>.sql`` files next to the code that they describe. They are not
written for scale, and may select from the raw tables and from each other.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def render_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Render the named query over the raw tables, with its dependencies inlined as CTEs."""
    sql_dirs = [*_PACKAGE_DIR.glob("*/sql"), *extra_dirs]
    sql_files = {
        path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
