"""Rebuilding clusters after a loss, and checking an install before it is sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libvault import BACKUP_ROOT
from libvault.functions.docs import is_valid_json, statuses_length
from libvault.functions.paths import backup_path, cluster_dir, is_file_value
from libvault.functions.text import strip_ws
from libvault.operators.common import not_failed
from libvault.operators.restore import name_matches, restorable_entries, spec_key
from libvault.session import saved, shuffle_joined
from libvault.sources.status_docs import current_entries


def newest_readable(manifests: DataFrame) -> DataFrame:
    """Per backup folder its newest manifest that a restore can use."""
    usable = manifests.filter(is_valid_json(F.col("payload")) & (statuses_length(F.col("payload")) > 0))
    best = usable.groupBy("cluster_dir").agg(
        F.max(F.struct("snapshot_date", "written_at", "manifest_path")).alias("m")).select("m.manifest_path")
    return manifests.join(best, "manifest_path", "left_semi")


def recover_fleet(clusters: DataFrame, manifests: DataFrame, storage: DataFrame, lost_path: str,
                  root: str = BACKUP_ROOT) -> DataFrame:
    """One install request per listed cluster, from the newest readable backup of its folder.

    A file library installs from its backup copy if storage has it, else from its original
    place, else it is left out. What is left out is written to the table ``lost_path`` with
    its cluster and original value. All other libraries pass unchanged, in list order.
    """
    chosen = newest_readable(manifests)
    entries = restorable_entries(chosen)
    is_file = not_failed(F.col("status")) & is_file_value(F.col("lib_value"), F.col("is_string"))
    copy = backup_path(root, F.col("cluster_dir"), F.col("snapshot_date"), F.col("lib_value"))
    entries = entries.withColumn("source", F.when(is_file, F.col("lib_value"))).withColumn("copy", F.when(is_file, copy))
    for column in ("copy", "source"):
        present = storage.select(F.col("uri").alias(column), F.lit(True).alias(f"has_{column}")).distinct()
        entries = entries.join(present, column, "left")
    origin = (F.when(F.col("source").isNull(), "unchanged").when(F.col("has_copy"), "backup")
              .when(F.col("has_source"), "source").otherwise("lost"))
    spec = (F.when(origin == "backup", F.to_json(F.create_map("lib_type", "copy")))
            .when(origin != "lost", F.col("library_json")))
    found = saved(entries.select("manifest_path", "cluster_dir", "snapshot_date", "pos", "lib_type", "source",
                                 origin.alias("origin"), spec.alias("spec")), "recovered-libraries")

    named = clusters.select("cluster_id", cluster_dir(F.col("cluster_name")).alias("cluster_dir"))
    named.join(found.filter("origin = 'lost'"), "cluster_dir").select(
        "cluster_id", "snapshot_date", "pos", "lib_type", F.col("source").alias("lib_value")).write.parquet(lost_path)

    kinds = {"n_from_backup": "backup", "n_from_source": "source", "n_lost": "lost", "n_unchanged": "unchanged"}
    lists = found.groupBy("cluster_dir").agg(
        *[F.count_if(F.col("origin") == kind).alias(name) for name, kind in kinds.items()],
        F.array_sort(F.collect_list(F.when(F.col("spec").isNotNull(), F.struct("pos", "spec")))).alias("specs"))
    text = F.concat(F.lit("["), F.array_join(F.transform("specs", lambda s: s["spec"]), ","), F.lit("]"))
    snapshots = chosen.select("cluster_dir", "snapshot_date")
    # A list of nothing but null libraries leaves no entry, yet its cluster has a snapshot.
    return named.join(snapshots, "cluster_dir", "left").join(lists, "cluster_dir", "left").select(
        "cluster_id", "snapshot_date", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in kinds],
        F.when(F.col("snapshot_date").isNotNull(), F.coalesce(text, F.lit("[]"))).alias("libraries_json"))


def package_of(lib_type: Column, value: Column) -> Column:
    """What stays the same when a package changes its version; null for files and cran."""
    maven = F.when(value.contains(":"), F.regexp_extract(value, r"(?s)^(.*):", 1))
    pypi = F.lower(strip_ws(F.regexp_extract(value, r"(?s)^([^=<>~!]*)", 1)))
    return F.when(lib_type == "maven", maven).when(lib_type == "pypi", pypi)


def install_preflight(specs: DataFrame, clusters: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare each hand-written entry with what its target has: `installed`, `conflict` or `new`.

    `existing` lists the target's libraries of the same type that are the entry itself or
    another version of its package. Entries whose target's name is unknown or ambiguous are
    left out. Entries and libraries meet by value or by package, never pair by pair.
    """
    target = name_matches(clusters).filter("n_matches = 1").select(
        F.col("name").alias("target_cluster"), F.col("any_id").alias("target_cluster_id"))
    wanted = (specs.filter("raw_value is not null").dropDuplicates(["request_id", "pos"]).join(target, "target_cluster")
              .select("request_id", "pos", "target_cluster_id", spec_key(F.col("raw_key")).alias("lib_type"), "raw_value"))

    field = F.when(F.col("lib_type") == "maven", F.get_json_object("lib_value", "$.coordinates")).when(
        F.col("lib_type").isin("pypi", "cran"), F.get_json_object("lib_value", "$.package"))
    present = current_entries(docs).select(
        F.col("cluster_id").alias("target_cluster_id"), "lib_type",
        F.when(F.col("is_string"), F.col("lib_value")).otherwise(field).alias("value")).filter("value is not null").distinct()

    def match_keys(value: str) -> Column:
        return F.explode(F.array_compact(F.array(
            F.concat(F.lit("value "), value), F.concat(F.lit("package "), package_of(F.col("lib_type"), F.col(value))))))

    met = (wanted.withColumn("key", match_keys("raw_value"))
           .join(present.withColumn("key", match_keys("value")), ["target_cluster_id", "lib_type", "key"])
           .groupBy("request_id", "pos").agg(F.array_sort(F.collect_set("value")).alias("existing")))
    existing = F.coalesce("existing", F.array().cast("array<string>"))
    state = (F.when(F.array_contains(existing, F.col("raw_value")), "installed")
             .when(F.size(existing) > 0, "conflict").otherwise("new"))
    return wanted.join(shuffle_joined(met), ["request_id", "pos"], "left").select(
        "request_id", "pos", "target_cluster_id", "lib_type", state.alias("state"), existing.alias("existing"))
