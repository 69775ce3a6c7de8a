"""Reference SQL statements that define the expected result of each query.

Each is named after its query and stored in a ``sql`` folder next to it. The statements run on
DuckDB over the six tables of an export, share no code with the Spark jobs, and serve as their test
oracles. A statement may reference another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_specification(name: str) -> bool:
    """Return whether a statement with this name exists. Estimates and models have none."""
    return name in _load_statements()


def get_specification(name: str) -> str:
    """Return the SQL for the named statement, with its transitive dependencies as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
