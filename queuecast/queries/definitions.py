"""DuckDB SQL definitions of the query results, used to cross-check the Spark jobs.

Each ``.sql`` file contains one ``SELECT`` over the input tables. It may also reference other definitions
by file name; the loader prepends those dependencies as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load every definition in ``folders`` as a self-contained SQL statement, keyed by name."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for table in dependencies
                        for cte_name in resolve_dependencies(table)
                    ),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
