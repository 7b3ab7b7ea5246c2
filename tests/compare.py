"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

TABLES = ["compute_clusters", "library_status_docs", "backup_manifests", "storage_objects",
          "restore_requests", "manual_specs", "install_polls", "poll_baselines",
          "export_audit", "import_audit", "copy_outcomes", "copy_audit"]


def canon(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, str) and "|" in v:
        head, _, tail = v.partition("|")
        if tail[:1] in "{[":
            return head + "|" + canon(tail)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def diff(spark_df, tables_dir: str, sql: str, show: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets), else a short report."""
    cols, drows = duck_rows(tables_dir, sql)
    missing_cols = [c for c in cols if c not in spark_df.columns]
    if missing_cols:
        return f"columns missing from the Spark result: {missing_cols}"
    srows = spark_rows(spark_df, cols)
    a = Counter(tuple(canon(v) for v in r) for r in srows)
    b = Counter(tuple(canon(v) for v in r) for r in drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:show]
    only_d = list((b - a).elements())[:show]
    return (f"{sum(a.values())} Spark rows vs {sum(b.values())} DuckDB rows; columns {cols}\n"
            f"only in Spark: {only_s}\nonly in DuckDB: {only_d}")
