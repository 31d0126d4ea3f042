"""Reference DuckDB SQL for the predefined queries. The tests validate the Spark results against it.

Each file is one ``SELECT`` over the input tables. A ``-- uses: a, b`` line includes other files as named CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Build a self-contained query from ``<name>.sql``, searching ``sql_dir`` and then this module's directory."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            path = sql_dir / f"{cte_name}.sql"
            sql = (path if path.exists() else _SQL_DIR / path.name).read_text(
                encoding="utf-8"
            )
            for dependencies in _USES_PATTERN.findall(sql):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
