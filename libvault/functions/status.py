"""Library status normalisation and per-poll counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status names the install loop tells apart, compared after lower-casing.
# Every other spelling (INSTALLING, RESOLVING, SKIPPED, ...) counts as "other".
KNOWN_STATUSES = ("installed", "failed", "pending")


def status_norm(status: Column) -> Column:
    return F.lower(status)


def count_status(statuses: Column, status: str) -> Column:
    """Number of array elements whose lower-case form equals ``status``."""
    return F.size(F.filter(statuses, lambda s: F.lower(s) == F.lit(status))).cast("bigint")


def count_other(statuses: Column) -> Column:
    """Elements that are none of the known statuses, nulls included."""
    return F.size(F.filter(
        statuses,
        lambda s: F.coalesce(~F.lower(s).isin(*KNOWN_STATUSES), F.lit(True)))).cast("bigint")
