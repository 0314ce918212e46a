"""Load the simple DuckDB reference queries that define each job's expected output."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent / "views"


def load_equivalent_sql(job: Callable) -> str | None:
    """Return a job's reference query over the input dataset views, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(sql: str) -> str:
    """Prepend CTEs for the shared views that a query references, directly or transitively."""
    views = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SHARED_VIEWS_DIR.glob("*.sql")
    }

    def resolve_dependencies(query: str) -> list[str]:
        referenced_views = [
            name for name in re.findall(r"(?:FROM|JOIN) (\w+)", query) if name in views
        ]
        return [
            view
            for name in referenced_views
            for view in (*resolve_dependencies(views[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{views[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )
