"""Result SQL (DuckDB dialect): each file states what one checkable job returns.

Each ``<job>.sql`` file computes the job's result directly from the raw
feeds, registered as views under their feed names.  The test suite runs
them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
