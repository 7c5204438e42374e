"""Reference implementations of the jobs in DuckDB SQL. Tests compare each job's output with its query.

Each file is named after the result it computes. A query can reference another as ``{name}``, or pipe
a table through queries that read from ``$rows`` with ``{table | first_step | second_step}``.
"""

import re
from importlib.resources import files

REFERENCE_PATTERN = re.compile(r"\{([\w |]+)\}")


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_definition(name: str) -> str:
    """Render a named definition or pipeline as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def register_cte(*pipeline: str) -> str:
        *upstream, last_step = pipeline
        cte_name = "__".join(pipeline)
        if cte_name not in ctes and last_step in list_definition_names():
            query = files(__name__).joinpath(f"{last_step}.sql").read_text()
            query = REFERENCE_PATTERN.sub(
                lambda match: register_cte(*match[1].split(" | ")), query
            )
            ctes[cte_name] = (
                query.replace("$rows", register_cte(*upstream)) if upstream else query
            )
        return cte_name

    final_cte = register_cte(*name.split(" | "))
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {final_cte}"
