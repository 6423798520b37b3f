"""Reference SQL for the job outputs, in the DuckDB dialect.

The queries live in the ``sql`` folders next to the jobs. They are not optimized for scale; the
tests use them as an independent reference implementation. They read the input tables by name.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_VIEWS = _PACKAGE / "sources" / "typed_views.sql"


def with_views(query: str, documents: str = "stored_orders") -> str:
    """Prepend the shared views to ``query`` as CTEs, using ``documents`` as the order store."""
    views = _VIEWS.read_text(encoding="utf-8").replace("$documents", documents)
    return f"WITH {views}SELECT * FROM (\n{query}\n)"


def all_statements(documents: str = "stored_orders") -> dict[str, str]:
    """Return all available reference SQL statements, keyed by job name."""
    statements = {
        path.stem: with_views(path.read_text(encoding="utf-8"), documents)
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
    return statements | {"stream_kpi_dashboard": statements["kpi_dashboard"]}
