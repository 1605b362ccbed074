"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the source tables by
name.  ``{other}`` includes the text of ``other.sql``.  Tests run these
statements in DuckDB over the same Parquet tables and compare results.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"\{([a-z_][a-z0-9_]*)\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
