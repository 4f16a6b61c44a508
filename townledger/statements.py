"""Reference implementations of the queries in plain, row-level DuckDB SQL, used to test the Spark jobs.

The SQL files live next to the jobs, in each package's ``sql`` folder. Each contains one ``SELECT`` over the raw tables
and the other files, which it references by name as tables.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

DEFINITIONS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for package in ("sources", "records", "income", "geometry")
    for entry in files("townledger").joinpath(package, "sql").iterdir()
}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named result."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend all transitive dependencies of ``query`` as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(DEFINITIONS[name])
            pending += dependencies[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{DEFINITIONS[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + query if ctes else query


def _find_dependencies(query: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query)
        if name in DEFINITIONS
    ]
