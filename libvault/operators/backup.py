"""Backup planning and checks over saved manifests and the storage listing.

Planning is pure: it says which files a snapshot copies and where each copy
goes, so it can be inspected and verified before any byte moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libvault import BACKUP_ROOT
from libvault.functions.docs import is_valid_json, json_kind, statuses_length
from libvault.functions.paths import backup_path, cluster_dir, is_file_value
from libvault.operators.common import later_differs, not_failed
from libvault.sources.status_docs import flatten_statuses

MANIFEST_KEYS = ["manifest_path", "cluster_dir", "snapshot_date"]


def flatten_manifests(manifests: DataFrame) -> DataFrame:
    """One row per listed library of every readable manifest, with folder, date and position."""
    cols = MANIFEST_KEYS + ["payload"]
    return flatten_statuses(manifests.select(*cols))


def classify_libraries(manifests: DataFrame) -> DataFrame:
    """Mark each saved library as a copyable file or a remote-repository library."""
    e = flatten_manifests(manifests).filter(F.col("lib_type").isNotNull())
    is_file = is_file_value(F.col("lib_value"), F.col("is_string"))
    return e.select("manifest_path", "pos", "lib_type", is_file.alias("is_file"),
                    F.when(is_file, F.col("lib_type")).otherwise(F.lit("REMOTE_REPO"))
                    .alias("import_type"))


def _export_rows(manifests: DataFrame, root: str) -> DataFrame:
    e = flatten_manifests(manifests)
    e = e.filter(F.col("lib_type").isNotNull() & not_failed(F.col("status"))
                 & is_file_value(F.col("lib_value"), F.col("is_string")))
    return e.select("manifest_path", "cluster_dir", "snapshot_date", "pos", "lib_type",
                    F.col("lib_value").alias("src"),
                    backup_path(root, F.col("cluster_dir"), F.col("snapshot_date"),
                                F.col("lib_value")).alias("dst"))


def plan_export(manifests: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Library files each snapshot copies and their destinations.

    Two files with one base name get one destination; the highest position
    wins and every earlier row with a different source is `shadowed`.
    """
    rows = later_differs(_export_rows(manifests, root), ["manifest_path", "dst"], "pos", "src")
    return rows.select("manifest_path", "pos", "lib_type", "src", "dst", "shadowed")


def backup_verification(manifests: DataFrame, storage: DataFrame,
                        root: str = BACKUP_ROOT) -> DataFrame:
    """Check each planned copy against storage: present, and the source's size."""
    plan = plan_export(manifests, root).filter(~F.col("shadowed"))
    sizes = storage.select("uri", "size_bytes")
    src = sizes.select(F.col("uri").alias("src"), F.col("size_bytes").alias("src_bytes"))
    dst = sizes.select(F.col("uri").alias("dst"), F.col("size_bytes").alias("dst_bytes"))
    v = plan.join(src, "src", "left").join(dst, "dst", "left")
    state = (F.when(F.col("dst_bytes").isNull(), "missing_copy")
             .when(F.col("src_bytes").isNotNull() & (F.col("src_bytes") != F.col("dst_bytes")),
                   "size_mismatch")
             .otherwise("ok"))
    return v.select("manifest_path", "pos", "src", "dst", "src_bytes", "dst_bytes",
                    state.alias("state"))


def backup_bytes_by_snapshot(manifests: DataFrame, storage: DataFrame) -> DataFrame:
    """Files and bytes each readable snapshot copies, from the storage listing."""
    readable = manifests.filter(is_valid_json(F.col("payload")))
    base = readable.select(*MANIFEST_KEYS,
                           F.coalesce(statuses_length(F.col("payload")), F.lit(0))
                           .cast("bigint").alias("n_libraries"))
    files = _export_rows(manifests, BACKUP_ROOT)
    per_file = files.groupBy("manifest_path", "src").agg(F.count(F.lit(1)).alias("n"))
    sized = per_file.join(storage.select(F.col("uri").alias("src"), "size_bytes"), "src", "left")
    agg = (sized.groupBy("manifest_path")
           .agg(F.sum("n").alias("n_files"),
                F.count(F.lit(1)).alias("n_distinct_files"),
                F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes"),
                F.count(F.when(F.col("size_bytes").isNull(), 1)).alias("n_missing")))
    out = base.join(agg, "manifest_path", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(*MANIFEST_KEYS, "n_libraries",
                      F.coalesce("n_files", zero).cast("bigint").alias("n_files"),
                      F.coalesce("n_distinct_files", zero).alias("n_distinct_files"),
                      F.coalesce("bytes", zero).cast("bigint").alias("bytes"),
                      F.coalesce("n_missing", zero).alias("n_missing"))


def orphan_backup_files(manifests: DataFrame, storage: DataFrame,
                        root: str = BACKUP_ROOT) -> DataFrame:
    """Objects under the backup root that no manifest accounts for."""
    e = flatten_manifests(manifests)
    copies = (e.filter(not_failed(F.col("status"))
                       & is_file_value(F.col("lib_value"), F.col("is_string")))
              .select(backup_path(root, F.col("cluster_dir"), F.col("snapshot_date"),
                                  F.col("lib_value")).alias("uri")))
    accounted = manifests.select(F.col("manifest_path").alias("uri")).unionByName(copies)
    under_root = storage.filter(F.col("uri").startswith(root.rstrip("/") + "/"))
    return (under_root.join(accounted, "uri", "left_anti")
            .select("uri", "size_bytes", "modified_at"))


def duplicate_artifact_content(storage: DataFrame) -> DataFrame:
    """Stored objects grouped by identical content, with the space duplicates take."""
    s = storage.filter(F.col("content_hash").isNotNull())
    return (s.groupBy("content_hash")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.min(F.struct("uri", "size_bytes")).alias("keep"),
                 F.array_sort(F.collect_list("uri")).alias("uris"))
            .filter(F.col("n_objects") >= 2)
            .select("content_hash", "n_objects", "total_bytes",
                    (F.col("total_bytes") - F.col("keep.size_bytes")).alias("reclaimable_bytes"),
                    "uris"))


def snapshot_retention_plan(manifests: DataFrame, requests: DataFrame, keep: int = 3) -> DataFrame:
    """Keep the newest ``keep`` snapshots per folder and every snapshot a request names."""
    w = Window.partitionBy("cluster_dir").orderBy(F.col("snapshot_date").desc())
    ranked = manifests.select(*MANIFEST_KEYS, F.row_number().over(w).cast("int").alias("rank"))
    wanted = (requests.select(cluster_dir(F.col("source_cluster")).alias("cluster_dir"),
                              F.col("import_date").alias("date_text"))
              .filter(F.col("date_text").isNotNull()).distinct())
    ranked = ranked.withColumn("date_text", F.date_format("snapshot_date", "yyyy-MM-dd"))
    marked = ranked.join(wanted.withColumn("requested", F.lit(True)),
                         ["cluster_dir", "date_text"], "left")
    reason = (F.when(F.col("rank") <= keep, "recent")
              .when(F.col("requested"), "requested").otherwise("expired"))
    return marked.select(*MANIFEST_KEYS, "rank", (reason != "expired").alias("keep"),
                         reason.alias("reason"))


def clusters_without_backup(clusters: DataFrame, manifests: DataFrame,
                            as_of: str = "2026-11-30", stale_days: int = 7) -> DataFrame:
    """Listed clusters whose folder has no snapshot within ``stale_days`` of ``as_of``."""
    last = manifests.groupBy("cluster_dir").agg(F.max("snapshot_date").alias("last_snapshot_date"))
    c = clusters.select("cluster_id", "cluster_name",
                        cluster_dir(F.col("cluster_name")).alias("cluster_dir"))
    j = c.join(last, "cluster_dir", "left")
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_snapshot_date"))
    return (j.withColumn("days_since", days.cast("int"))
            .filter(F.col("last_snapshot_date").isNull() | (F.col("days_since") > stale_days))
            .select("cluster_id", "cluster_name", "cluster_dir", "last_snapshot_date", "days_since"))


def snapshot_catalog(manifests: DataFrame) -> DataFrame:
    """Per backup folder: the snapshot dates available and how many are readable."""
    n = statuses_length(F.col("payload"))
    readable = F.coalesce(is_valid_json(F.col("payload")) & (n > 0), F.lit(False))
    return (manifests.groupBy("cluster_dir")
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.count(F.when(readable, 1)).alias("n_readable"),
                 F.min("snapshot_date").alias("first_date"),
                 F.max("snapshot_date").alias("last_date"),
                 F.array_sort(F.collect_list("snapshot_date")).alias("dates"),
                 F.array_sort(F.collect_set("cluster_name")).alias("cluster_names")))


def shared_folder_conflicts(clusters: DataFrame) -> DataFrame:
    """Backup folders that several listed clusters map to."""
    c = clusters.select("cluster_id", "cluster_name",
                        cluster_dir(F.col("cluster_name")).alias("cluster_dir"))
    return (c.groupBy("cluster_dir")
            .agg(F.count(F.lit(1)).alias("n_clusters"),
                 F.countDistinct("cluster_name").alias("n_names"),
                 F.array_sort(F.collect_list("cluster_id")).alias("cluster_ids"),
                 F.array_sort(F.collect_set("cluster_name")).alias("cluster_names"))
            .filter(F.col("n_clusters") >= 2))


def unsafe_cluster_dirs(clusters: DataFrame) -> DataFrame:
    """Clusters whose folder name would escape their own folder under the root."""
    d = cluster_dir(F.col("cluster_name"))
    reason = (F.when(d == "", "empty")
              .when(d.contains("/") | d.contains("\\"), "slash")
              .when(d.contains(".."), "dot_segment")
              .when(d == ".", "dot_segment"))
    return (clusters.select("cluster_id", "cluster_name", d.alias("cluster_dir"),
                            reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def cluster_rename_tracking(manifests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Clusters whose manifests carry a name other than the current one."""
    m = (manifests.filter(F.col("cluster_id").isNotNull() & F.col("cluster_name").isNotNull())
         .select("cluster_id", F.col("cluster_name").alias("old_name"), "snapshot_date"))
    c = clusters.select("cluster_id", F.col("cluster_name").alias("current_name"))
    j = m.join(c, "cluster_id").filter(F.col("old_name") != F.col("current_name"))
    return (j.groupBy("cluster_id", "current_name")
            .agg(F.array_sort(F.collect_set("old_name")).alias("old_names"),
                 F.max("snapshot_date").alias("last_old_date")))


def manifest_problem(manifests: DataFrame) -> F.Column:
    """Why a restore cannot use a manifest, or null when it can."""
    payload = F.col("payload")
    n = statuses_length(payload)
    return (F.when(~is_valid_json(payload), "invalid_json")
            .when(json_kind(payload) != "OBJECT", "not_object")
            .when(F.coalesce(n, F.lit(0)) == 0, "no_libraries")
            .when(F.col("cluster_name").isNotNull()
                  & (cluster_dir(F.col("cluster_name")) != F.col("cluster_dir")), "dir_mismatch"))


def quarantine_manifests(manifests: DataFrame) -> DataFrame:
    """Saved manifests a restore cannot use, with the first reason that applies."""
    return (manifests.select(*MANIFEST_KEYS, manifest_problem(manifests).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def snapshot_diff(manifests: DataFrame) -> DataFrame:
    """Libraries added or removed between consecutive readable snapshots of a folder."""
    readable = manifests.filter(is_valid_json(F.col("payload")))
    w = Window.partitionBy("cluster_dir").orderBy("snapshot_date")
    order = readable.select("cluster_dir", "snapshot_date",
                            F.lag("snapshot_date").over(w).alias("prev_date"),
                            F.lead("snapshot_date").over(w).alias("next_date"))
    items = (flatten_manifests(readable).filter(F.col("lib_type").isNotNull())
             .select("cluster_dir", "snapshot_date", "lib_type", "lib_value").distinct())
    with_order = items.join(order, ["cluster_dir", "snapshot_date"])
    # An item present at date d is "added" at d unless also present at prev(d),
    # and "removed" at next(d) unless also present there.
    present = items.select("cluster_dir", F.col("snapshot_date").alias("d"),
                           "lib_type", "lib_value", F.lit(True).alias("hit"))
    added = (with_order.filter(F.col("prev_date").isNotNull())
             .join(present.withColumnRenamed("d", "prev_date"),
                   ["cluster_dir", "prev_date", "lib_type", "lib_value"], "left_anti")
             .select("cluster_dir", "snapshot_date", "prev_date",
                     F.lit("added").alias("change"), "lib_type", "lib_value"))
    removed = (with_order.filter(F.col("next_date").isNotNull())
               .join(present.withColumnRenamed("d", "next_date"),
                     ["cluster_dir", "next_date", "lib_type", "lib_value"], "left_anti")
               .select("cluster_dir", F.col("next_date").alias("snapshot_date"),
                       F.col("snapshot_date").alias("prev_date"),
                       F.lit("removed").alias("change"), "lib_type", "lib_value"))
    return added.unionByName(removed)
