"""Distributed copy of library files to their backup paths.

Each destination is written by exactly one task: rows sharing a destination
are resolved first (the greatest manifest and position wins, other sources
are `shadowed`), then the winners are hash-partitioned by destination and
copied inside Python workers with ``pyarrow.fs``. A copy is written under a
temporary name in the destination folder and renamed into place, so a task
retried after a lost executor simply writes the same bytes again. Outcomes
are persisted before anything is derived from them, so later steps never
re-run the copy.

Backups of many dates and clusters hold the same library files. Each source is
copied once, and its other destinations become hard links to that copy where the
file system has them. Copies are replaced as a whole, never changed in place, and
removing one leaves the others. Elsewhere every destination gets its own bytes.

``uri_map`` maps URI prefixes (``dbfs:/``, ``s3://``, ...) to places a worker
can open: a local or mounted folder, or a URI ``pyarrow.fs`` understands.
"""

from __future__ import annotations

import contextlib
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.session import ship_package

OUTCOME_SCHEMA = ("manifest_path string, pos int, src string, dst string, outcome string, "
                  "bytes bigint, error string")
CHUNK = 8 * 1024 * 1024


def map_uri(uri: str, uri_map: dict[str, str]) -> str | None:
    """Rewrite ``uri`` by its longest matching prefix, or None when none matches."""
    best = None
    for prefix in uri_map:
        if uri.startswith(prefix) and (best is None or len(prefix) > len(best)):
            best = prefix
    if best is None:
        return None
    return uri_map[best] + uri[len(best):]


def _open(location: str):
    from pyarrow import fs as pafs
    return pafs.FileSystem.from_uri(location)


def _link(copy: str, tmp: str, target: str) -> int | None:
    """Make ``target`` a hard link to ``copy``; returns its size, or None where links are not possible."""
    try:
        os.link(copy, tmp)
    except OSError:
        return None
    os.replace(tmp, target)
    with contextlib.suppress(FileNotFoundError):
        os.remove(tmp)  # Still there if the target was a link to the same copy already.
    return os.path.getsize(target)


def copy_one(src: str, dst: str, uri_map: dict[str, str], copy: str | None = None
             ) -> tuple[str, int | None, str | None]:
    """Copy one file; returns (outcome, bytes, error) and never raises.

    ``copy`` is a destination that already holds the source's bytes, if there is one.
    """
    from pyarrow import fs as pafs
    s_loc, d_loc = map_uri(src, uri_map), map_uri(dst, uri_map)
    if s_loc is None:
        return "failed", None, f"no mapping for source {src}"
    if d_loc is None:
        return "failed", None, f"no mapping for destination {dst}"
    if ".." in dst.split("/"):
        return "failed", None, f"destination leaves its folder: {dst}"
    tmp = None
    try:
        s_fs, s_path = _open(s_loc)
        d_fs, d_path = _open(d_loc)
        info = s_fs.get_file_info(s_path)
        if info.type != pafs.FileType.File:
            return "failed", None, f"source not found: {src}"
        folder = d_path.rpartition("/")[0]
        d_fs.create_dir(folder, recursive=True)
        # A fixed-length hidden name, so long file names stay within name limits.
        tmp = f"{folder}/.copy-{uuid.uuid4().hex}.tmp"
        if copy and isinstance(d_fs, pafs.LocalFileSystem):
            c_fs, c_path = _open(map_uri(copy, uri_map))
            n = _link(c_path, tmp, d_path) if isinstance(c_fs, pafs.LocalFileSystem) else None
            if n is not None:
                return "copied", n, None
        n = 0
        with s_fs.open_input_stream(s_path) as r, d_fs.open_output_stream(tmp) as w:
            while True:
                chunk = r.read(CHUNK)
                if not chunk:
                    break
                w.write(chunk)
                n += len(chunk)
        d_fs.move(tmp, d_path)
        return "copied", n, None
    except Exception as exc:
        if tmp is not None:
            try:
                d_fs.delete_file(tmp)
            except Exception:
                pass
        return "failed", None, f"{type(exc).__name__}: {exc}"


def _copier(uri_map: dict[str, str]):
    def run(batches):
        for pdf in batches:
            results = [copy_one(s, d, uri_map, c) for s, d, c in zip(pdf["src"], pdf["dst"], pdf["copy"])]
            out = pdf[["manifest_path", "pos", "src", "dst"]].copy()
            out["outcome"] = [r[0] for r in results]
            out["bytes"] = pd.array([r[1] for r in results], dtype="Int64")
            out["error"] = [r[2] for r in results]
            yield out
    return run


def resolve_destinations(plan: DataFrame, rank: tuple[str, ...] = ("manifest_path", "pos")
                         ) -> DataFrame:
    """Mark each plan row as its destination's `winner` (greatest ``rank``),
    `shadowed` (another source), or `same` (the winner's source again)."""
    win = plan.groupBy("dst").agg(F.max(F.struct(*rank, "src")).alias("w"))
    j = plan.join(win, "dst")
    is_winner = F.lit(True)
    for c in rank:
        is_winner = is_winner & (F.col(c) == F.col(f"w.{c}"))
    role = (F.when(is_winner, "winner")
            .when(F.col("src") != F.col("w.src"), "shadowed").otherwise("same"))
    return j.select(*plan.columns, role.alias("role"))


def copy_artifacts(plan: DataFrame, uri_map: dict[str, str], outcomes_path: str,
                   partitions: int | None = None,
                   rank: tuple[str, ...] = ("manifest_path", "pos")) -> DataFrame:
    """Copy every winning plan row's file and return one outcome row per plan row.

    ``plan`` has `manifest_path`, `pos`, `src` and `dst`; among rows sharing a
    destination the greatest ``rank`` wins. Outcomes of the copies are written
    to ``outcomes_path`` and read back from there.
    """
    spark: SparkSession = plan.sparkSession
    ship_package(spark)
    extra = [c for c in rank if c not in ("manifest_path", "pos")]
    rows = resolve_destinations(plan.select("manifest_path", "pos", "src", "dst", *extra), rank)
    n = partitions or max(8, spark.sparkContext.defaultParallelism * 4)
    winners = rows.filter(F.col("role") == "winner").select("manifest_path", "pos", "src", "dst")
    refused = F.array_contains(F.split("dst", "/"), "..")
    first = (winners.groupBy("src").agg(F.min(F.struct(refused.alias("refused"), "dst")).alias("f"))
             .select("f.dst", F.lit(True).alias("first")))
    winners = winners.join(first, "dst", "left")

    def run(part: DataFrame, mode: str) -> DataFrame:
        part = part.select("manifest_path", "pos", "src", "dst", "copy").repartition(n, "dst")
        part.mapInPandas(_copier(dict(uri_map)), OUTCOME_SCHEMA).write.mode(mode).parquet(outcomes_path)
        return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)

    done = run(winners.filter("first").withColumn("copy", F.lit(None).cast("string")), "overwrite")
    copies = done.filter("outcome = 'copied'").groupBy("src").agg(F.min("dst").alias("copy"))
    done = run(winners.filter("first is null").join(copies, "src", "left"), "append")
    by_dst = done.select("dst", F.col("outcome").alias("w_outcome"),
                         F.col("bytes").alias("w_bytes"), F.col("error").alias("w_error"))
    j = rows.join(by_dst, "dst", "left")
    shadowed = F.col("role") == "shadowed"
    return j.select("manifest_path", "pos", "src", "dst", *extra,
                    F.when(shadowed, "shadowed").otherwise(F.col("w_outcome")).alias("outcome"),
                    F.when(~shadowed, F.col("w_bytes")).alias("bytes"),
                    F.when(~shadowed, F.col("w_error")).alias("error"))
