"""SQL statements of query results, for checking the queries against an independent engine.

Each `<query>.sql` file beside the code that computes the query states its
result in plain SQL (DuckDB dialect) over tables registered under their own
names, with the query's default parameters.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("dealscope.operators", "dealscope.plans", "dealscope.sources", "dealscope.streaming")


def query_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
