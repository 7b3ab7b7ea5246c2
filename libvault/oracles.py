"""DuckDB statements that state what several jobs return, used to cross-check them.

Each statement is a `.sql` file beside the operator code, named after the job.
The tables are registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    out = {}
    folder = resources.files("libvault.operators").joinpath("sql")
    if not folder.is_dir():
        return out
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
