"""DuckDB reference queries, written for clarity and used to verify job results in tests.

Each `NAME.sql` is a single SELECT that references input tables and other queries by name. A
`-- let NAME = OTHER` directive substitutes OTHER for NAME in the query and all its dependencies.
"""

import re
from importlib.resources import files


def has_sql(job_name: str) -> bool:
    """Return whether the job has a reference query."""
    return files(__name__).joinpath(f"{job_name}.sql").is_file()


def build_sql(job_name: str) -> str:
    """Build the full SQL for a job, including its dependencies as CTEs."""
    sql_dir = files(__name__)
    main_query = sql_dir.joinpath(f"{job_name}.sql").read_text()
    substitutions = dict(
        re.findall(r"^-- let (\w+) = (\w+)$", main_query, re.MULTILINE)
    )
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            sql_file = sql_dir.joinpath(
                f"{substitutions.get(table_name, table_name)}.sql"
            )
            if table_name not in ctes and sql_file.is_file():
                collect_dependencies(sql_file.read_text())
                ctes[table_name] = sql_file.read_text()

    collect_dependencies(main_query)
    ctes["result"] = main_query
    cte_clauses = [
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    ]
    return "WITH " + ",\n".join(cte_clauses) + "\nSELECT * FROM result"
