"""Independent reference implementations of the queries in DuckDB SQL.

`sql/<query>.sql` defines one query over the tables in the data directory. An optional first line, `-- uses: a, b as c`,
lists shared SQL files in `sql/steps/`. These are prepended as common table expressions (CTEs), named after the file or
the alias following `as`. The `{nutrients}` placeholder expands to the list of nutrient columns.
"""

import re
from importlib import resources

from larder.schema import NUTRIENTS

_SQL_DIR = resources.files(__package__) / "sql"


def build_all_statements() -> dict[str, str]:
    """Return a self-contained SELECT for every query that has a SQL file, keyed by query name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: build_statement(name) for name in names}


def build_statement(query_name: str) -> str:
    query = (_SQL_DIR / f"{query_name}.sql").read_text()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in {**_resolve_ctes(query), "result": query}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result".replace(
        "{nutrients}", ", ".join(NUTRIENTS)
    )


def _resolve_ctes(query: str) -> dict[str, str]:
    """Recursively resolve the CTEs a query uses and return them in dependency order."""
    header = re.match(r"-- uses: (.*)", query)
    ctes = {}
    for dependency in header.group(1).split(", ") if header else []:
        name, _, alias = dependency.partition(" as ")
        sql = (_SQL_DIR / "steps" / f"{name}.sql").read_text()
        ctes |= {**_resolve_ctes(sql), alias or name: sql}
    return ctes
