"""Reference SQL definitions of the job results, written for DuckDB.

Each definition lives in a ``sql`` folder next to its job, and the tests compare the job's output with it. They are
deliberately naive, computing month by month with none of the jobs' optimizations. The jobs never run them.

A file declares its dependencies in a ``-- uses:`` line. For jobs that return a packed table,
``<name>.sql`` defines the flat table and ``<name>_packed.sql`` defines the returned form.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def get_definition(name: str) -> str:
    """Return a definition's SQL, which references input tables and other definitions by name."""
    return _load_definitions()[name]


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", get_definition(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*resolve_dependencies(direct_dep), direct_dep]
        )
    )


def get_result_name(job: str) -> str:
    """Return the name of the definition for a job's result."""
    return f"{job}_packed" if f"{job}_packed" in _load_definitions() else job


def has_result_definition(job: str) -> bool:
    """Return whether the job has an exact SQL definition. Jobs that produce estimates or models do not."""
    return job in _load_definitions()


def build_result_query(job: str) -> str:
    """Build a single query that computes a job's result from the input tables."""
    name = get_result_name(job)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{get_definition(cte_name)})"
        for cte_name in [*resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
