"""Equivalent DuckDB SQL for the queries, written independently of their Spark plans.

Each file is named after the result it computes. An optional first line, `-- uses: a, b`, includes
the named files from `sql/shared` as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def list_equivalent_names() -> list[str]:
    """Return the sorted names of the results that have a SQL equivalent."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement over the shop tables, including any shared CTEs."""
    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    _collect_shared_ctes(body, ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def _collect_shared_ctes(sql: str, ctes: dict[str, str]) -> None:
    header = sql.partition("\n")[0]
    if not header.startswith(_USES_PREFIX):
        return
    for cte_name in header.removeprefix(_USES_PREFIX).replace(",", " ").split():
        if cte_name not in ctes:
            definition = (_SQL_DIR / "shared" / f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            _collect_shared_ctes(definition, ctes)
            ctes[cte_name] = definition
