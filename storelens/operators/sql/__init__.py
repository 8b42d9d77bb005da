"""Reference SQL (DuckDB dialect) for queries whose result SQL states exactly.

Each `<query>.sql` reads the bronze tables as views of the same names and
computes what the query of that name computes; tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
