"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

Each ``<JOB>_SQL`` constant lives beside its job, in the ``*_sql`` module of
the job's plan module; the tables are visible under their own names.
"""

from __future__ import annotations

import importlib

MODULES = ["archive_sql", "reports_sql", "listener_sql", "tracking_sql", "topic_sql", "people_sql"]


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in MODULES:
        mod = importlib.import_module(f"postflow.plans.{name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
