"""Export: back up the chosen clusters' libraries for one run date.

Steps, all as one Spark job per output:

1. choose clusters (all listed ones, or exact names; a name matching zero or
   several clusters selects none);
2. take each chosen cluster's newest fetch up to the end of the run date and
   quarantine fetches whose payload is null or not valid JSON;
3. save each readable document with a non-empty list as the cluster's
   manifest for the date (a rerun replaces only the rerun clusters);
4. plan one copy per eligible file library, resolving destinations shared by
   two files (greatest position, then greatest cluster id, wins);
5. copy the files when a URI mapping is given, persisting the outcomes;
6. append the run's EXPORT audit rows to the export log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault import BACKUP_ROOT
from libvault.functions.paths import backup_path, cluster_dir
from libvault.operators.audit import append_audit_log, log_rows_from_events
from libvault.operators.common import with_sequence
from libvault.operators.events import ORDER, export_events
from libvault.operators.inventory import export_candidates
from libvault.operators.restore import resolve
from libvault.session import scratch_path, work_dir
from libvault.sources.artifacts import copy_artifacts, resolve_destinations
from libvault.sources.manifests import write_manifest_files, write_manifests
from libvault.sources.status_docs import flatten_statuses, payload_problem


def choose_clusters(clusters: DataFrame, names: list[str] | None) -> DataFrame:
    """Clusters to export with a selection order: all of them, or the exact names given."""
    base = clusters.select("cluster_id", "cluster_name")
    if not names:
        return base.withColumn("sel_order", F.lit(0).cast("bigint"))
    spark = clusters.sparkSession
    wanted = spark.createDataFrame(list(enumerate(dict.fromkeys(names))),
                                   "sel_order bigint, cluster_name string")
    r = resolve(wanted, "cluster_name", clusters).filter(F.col("resolution") == "ok")
    return r.select("cluster_id", "cluster_name", "sel_order")


def documents_for_run(docs: DataFrame, chosen: DataFrame, run_date: str) -> DataFrame:
    """Each chosen cluster's newest fetch before the day after the run date."""
    end = (dt.date.fromisoformat(run_date) + dt.timedelta(days=1)).isoformat()
    before = docs.filter(F.col("fetched_at") < F.lit(end).cast("timestamp"))
    before = before.join(chosen.select("cluster_id"), "cluster_id", "left_semi")
    latest = (before.groupBy("cluster_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
              .select(F.col("m.fetch_id").alias("fetch_id")))
    return before.join(latest, "fetch_id", "left_semi")


class ExportRun:
    """The planned, not yet executed, parts of one export run."""

    def __init__(self, clusters: DataFrame, docs: DataFrame, storage: DataFrame, root: str,
                 run_date: str, names: list[str] | None):
        self.root, self.run_date = root, run_date
        self.chosen = choose_clusters(clusters, names).withColumn(
            "cluster_dir", cluster_dir(F.col("cluster_name"))).withColumn(
            "run_date_text", F.lit(run_date))
        # One document per chosen cluster, read by every later step: materialise it
        # once in the work folder instead of re-reading all fetches per step.
        work_dir(clusters.sparkSession)
        self.chosen = self.chosen.checkpoint()
        self.run_docs = documents_for_run(docs, self.chosen, run_date).checkpoint()
        self.docs_named = self.run_docs.join(self.chosen, "cluster_id").withColumn(
            "snapshot_date", F.lit(run_date).cast("date"))
        self.entries = flatten_statuses(self.docs_named.select(
            "cluster_id", "cluster_name", "cluster_dir", "snapshot_date", "payload"))
        planned = export_candidates(self.entries).select(
            "cluster_id", "cluster_name", "pos", "lib_type", F.col("lib_value").alias("src"),
            backup_path(root, F.col("cluster_dir"), F.col("snapshot_date"),
                        F.col("lib_value")).alias("dst"),
            F.concat(F.lit(root.rstrip("/") + "/"), F.col("cluster_dir"), F.lit(f"/{run_date}/"),
                     F.col("cluster_dir"), F.lit(".json")).alias("manifest_path"))
        listed = storage.select(F.col("uri").alias("src"), F.lit(True).alias("listed"))
        self.rows = resolve_destinations(planned, RANK).join(listed, "src", "left")

    def quarantine(self) -> DataFrame:
        return (self.run_docs.select("fetch_id", "cluster_id", "fetched_at",
                                     payload_problem(F.col("payload")).alias("reason"))
                .filter(F.col("reason").isin("null_payload", "invalid_json")))

    def outcomes(self, copies: DataFrame | None = None) -> DataFrame:
        """One row per planned copy with its outcome; from ``copies`` when bytes moved,
        else from the storage listing."""
        rows = self.rows
        if copies is not None:
            rows = rows.join(copies.select("dst", F.col("outcome").alias("copy_outcome"),
                                           F.col("error").alias("copy_error")), "dst", "left")
            copied = F.col("copy_outcome") == "copied"
            error = F.coalesce(F.col("copy_error"), F.lit("source not found"))
        else:
            copied = F.coalesce(F.col("listed"), F.lit(False))
            error = F.lit("source not found")
        shadowed = F.col("role") == "shadowed"
        outcome = F.when(shadowed, "shadowed").when(copied, "copied").otherwise("failed")
        err = F.when(~shadowed & ~F.coalesce(copied, F.lit(False)), error)
        return rows.select("cluster_id", "cluster_name", "pos", "lib_type", "src", "dst",
                           outcome.alias("outcome"), err.alias("error"))

    def events(self, outcomes: DataFrame) -> DataFrame:
        """The run's audit messages in order, with a dense `seq`."""
        ev = export_events(self.chosen, self.run_docs.select("cluster_id", "payload"),
                           self.entries, outcomes, self.root)
        return with_sequence(ev, ORDER)


RANK = ("pos", "cluster_id")


def export_snapshot(clusters: DataFrame, docs: DataFrame, storage: DataFrame, *,
                    root: str = BACKUP_ROOT, run_date: str = "2026-11-30",
                    names: list[str] | None = None, work: str | None = None,
                    uri_map: dict[str, str] | None = None,
                    export_log: str | None = None, log_table: str | None = None,
                    layout: str = "table") -> DataFrame:
    """Back up the chosen clusters and return one row per planned copy.

    ``work`` is the folder for this run's manifests, quarantine and copy
    outcomes (a new folder under the work folder by default). Without
    ``uri_map`` no bytes move and the outcome follows the storage listing.
    ``layout`` is `table` (manifests partitioned by date and folder under ``work``)
    or `files` (`<root>/<folder>/<date>/<folder>.json`, for which ``uri_map`` must
    say where the root is). The run's log goes to the folder ``export_log``, and is
    also registered as ``log_table`` if a name is given.
    """
    spark = clusters.sparkSession
    work = work or scratch_path(spark, "export")
    run = ExportRun(clusters, docs, storage, root, run_date, names)
    run.quarantine().write.mode("overwrite").parquet(f"{work}/quarantine")
    if layout == "files":
        written = write_manifest_files(run.docs_named, root, uri_map)
        written.write.mode("overwrite").parquet(f"{work}/manifests_written")
    else:
        write_manifests(run.docs_named, f"{work}/manifests")
    copies = None
    if uri_map is not None:
        winners = run.rows.filter((F.col("role") == "winner") & F.col("listed"))
        copies = copy_artifacts(winners.select("manifest_path", "pos", "src", "dst", "cluster_id"),
                                uri_map, f"{work}/copies", rank=RANK)
    run.outcomes(copies).write.mode("overwrite").parquet(f"{work}/outcomes")
    result = spark.read.parquet(f"{work}/outcomes")
    if export_log:
        load_id = F.date_trunc("second", F.current_timestamp())
        rows = log_rows_from_events(run.events(result), "export", load_id,
                                    F.lit(run_date).cast("date"), F.current_timestamp())
        append_audit_log(rows, export_log, "export", table=log_table)
    return result.drop("error")
