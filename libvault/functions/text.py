"""White-space handling that matches Python's ``str.strip`` family.

Spark's ``trim`` and ``rtrim`` remove only the space character, while log
messages end in newlines and typed keys carry tabs, so regular expressions
over the Unicode white-space class are used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rstrip_ws(col: Column) -> Column:
    """Remove trailing white space, newlines included."""
    return F.regexp_replace(col, r"(?U)\s+\z", "")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")
