"""Reference SQL kept beside the jobs as an independent statement of their results.

Each ``<job>.sql`` file in this folder states, in plain SQL over the stored
tables (registered as views under their names), what one job returns.  The
test-suite runs it on DuckDB and compares with the Spark job.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
