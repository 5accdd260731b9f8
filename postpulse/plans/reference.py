"""Reference SQL kept beside the jobs: DuckDB statements over views named like the tables.

They restate what a job returns in plain SQL and are used to test the Spark
jobs on small tables. Those in ``estimates/`` give the exact values that a job's
sketches must come close to.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
