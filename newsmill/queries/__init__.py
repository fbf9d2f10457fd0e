"""Predefined queries over a folder of crawl tables: ``(spark, tables_dir) -> DataFrame``.

:mod:`newsmill.sources.tables` lists the tables. Duplicate input rows are counted once. Queries
that write output use a new folder in the shared workspace.
"""

from importlib.resources import files


def duckdb_sql(query_name: str) -> str:
    """Return the DuckDB SQL that the tests use as the reference for a query.

    A ``-- uses: a, b`` line in a SQL file includes those statements as common table expressions.
    """
    *dependencies, main_query = _load_sql_with_dependencies(query_name).items()
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{main_query[1]})"
        if dependencies
        else main_query[1]
    )


def _load_sql_with_dependencies(query_name: str) -> dict[str, str]:
    sql = (
        files(__name__).joinpath("sql", f"{query_name}.sql").read_text(encoding="utf-8")
    )
    statements: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith("-- uses: "):
            for dependency in line.removeprefix("-- uses: ").split(", "):
                statements |= _load_sql_with_dependencies(dependency)
    return {**statements, query_name: sql}
