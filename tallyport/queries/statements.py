"""Reference implementations of the queries in plain DuckDB SQL, to cross-check the Spark plans.

``sql/<name>.sql`` holds one ``SELECT`` over the input tables. It may reference another statement
by name, as if it were a table.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared ones that others depend on."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def build_statement(name: str) -> str:
    """Build a standalone query for statement ``name``, with its dependencies inlined as CTEs."""
    statement_names = set(list_statement_names())
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if source in statement_names and source not in ctes:
                add_cte(source)
        ctes[cte_name] = body

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
