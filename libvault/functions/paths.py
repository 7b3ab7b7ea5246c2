"""Backup folder naming and the file-library test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value prefixes that mark a library as a file export copies. The test is
# case-sensitive and needs no colon, so `s3a://` matches and `DBFS:` does not.
FILE_PREFIXES = ("dbfs", "abfss", "s3")


def cluster_dir(name: Column) -> Column:
    """Backup folder of a cluster: its name with every space turned into `_`."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def base_name(uri: Column) -> Column:
    """Text after the last `/` (the whole value when there is none)."""
    return F.substring_index(uri, "/", -1)


def is_file_value(value: Column, is_string: Column | None = None) -> Column:
    """True when a library value is a string with one of the file prefixes."""
    test = F.lit(False)
    for prefix in FILE_PREFIXES:
        test = test | value.startswith(prefix)
    if is_string is not None:
        test = is_string & test
    return F.coalesce(test, F.lit(False))


def backup_path(root: str | Column, folder: Column, snapshot_date: Column,
                src: Column) -> Column:
    """`<root>/<folder>/<yyyy-MM-dd>/<base name of src>`; null when a part is null."""
    root_col = F.lit(root) if isinstance(root, str) else root
    return F.concat(root_col, F.lit("/"), folder, F.lit("/"),
                    F.date_format(snapshot_date, "yyyy-MM-dd"), F.lit("/"), base_name(src))
