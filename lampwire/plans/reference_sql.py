"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``<name>.sql`` file beside this module computes what the job of the
same name returns, over the landed tables registered as views.  Tests run
both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _all() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = load(fn[:-4])
    return out


QUERIES = _all()
