"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is named for the result it computes and is run over the extracts
registered as views under their table names. Tests compare the Spark
queries with them; they use the default ``Config`` values as literals.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
