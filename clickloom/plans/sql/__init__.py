"""Independent DuckDB reference queries for jobs with exact results. Tests compare job output against them.

The queries favour clarity and correctness over speed. They expect each input table as a view of the same name.
They can also reference shared definitions in ``views/`` by name, and macros in ``macros/`` as ``$name(column)``.
"""

import re
from importlib.resources import files

# In dependency order: each view may reference earlier ones.
VIEWS = (
    "counted_events",
    "decoded_records",
    "consumed_events",
    "consumed_counters",
    "written_events",
    "minute_lives",
    "request_elements",
    "request_outcomes",
    "live_entries",
    "page_moves",
)


def load_queries() -> dict[str, str]:
    """Load all reference queries, keyed by job name."""
    paths = sorted(
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {path.removesuffix(".sql"): _read(path) for path in paths}


def load_ground_truth_query(name: str) -> str:
    """Load a query from ``truths/``: the ground truth for an estimate, or the deterministic part of a result."""
    return _read(f"truths/{name}.sql")


def inline_views(query: str) -> str:
    """Make a query self-contained by inlining referenced views as CTEs and expanding macros."""
    ctes: list[str] = []
    for view in reversed(VIEWS):
        if re.search(rf"\b{view}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{view} AS MATERIALIZED (\n{_read(f'views/{view}.sql')})")
    sql = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
    return re.sub(
        r"\$(\w+)\((\w+)\)",
        lambda match: _read(f"macros/{match[1]}.sql").replace("$1", match[2]),
        sql,
    )


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text()
