"""What the fleet runs now: health, inventory and drift over current status fetches.

Every query here starts from each cluster's current fetch (its newest status
response with a valid payload) and works on the flattened library rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libvault.functions.docs import library_statuses
from libvault.functions.paths import is_file_value
from libvault.operators.common import is_failed, not_failed
from libvault.sources.status_docs import current_entries, current_fetches, flatten_statuses

IDENTITY = ["lib_type", "lib_value"]


def latest_status_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each fetched cluster's current library health, counted on the list itself."""
    cur = current_fetches(docs)
    items = library_statuses(F.col("payload"))

    def count(status: str):
        return F.coalesce(F.size(F.filter(items, lambda e: F.lower(e["status"]) == status)),
                          F.lit(0)).cast("bigint")

    n_libraries = F.coalesce(F.when(items.isNotNull(), F.size(items)), F.lit(0)).cast("bigint")
    health = cur.select(
        "cluster_id", "fetch_id", "fetched_at",
        n_libraries.alias("n_libraries"),
        count("installed").alias("n_installed"),
        count("failed").alias("n_failed"),
        count("pending").alias("n_pending"))
    health = health.withColumn(
        "n_other", F.col("n_libraries") - F.col("n_installed") - F.col("n_failed") - F.col("n_pending"))
    names = clusters.select("cluster_id", "cluster_name")
    return health.join(names, "cluster_id", "left").select(
        "cluster_id", "cluster_name", "fetch_id", "fetched_at", "n_libraries",
        "n_installed", "n_failed", "n_pending", "n_other")


def fleet_library_inventory(docs: DataFrame) -> DataFrame:
    """Per library identity: clusters listing it, and those where it is installed or failed.

    Two aggregations, both with map-side partial results: first per cluster and
    identity, then per identity, so a library present on every cluster is
    counted without a distinct-aggregate expansion.
    """
    e = current_entries(docs).filter(F.col("lib_type").isNotNull())
    per_cluster = (e.groupBy(*IDENTITY, "cluster_id")
                   .agg(F.max((F.lower("status") == "installed").cast("int")).alias("inst"),
                        F.max(is_failed(F.col("status")).cast("int")).alias("fail")))
    return (per_cluster.groupBy(*IDENTITY)
            .agg(F.count(F.lit(1)).alias("n_clusters"),
                 F.coalesce(F.sum("inst"), F.lit(0)).cast("bigint").alias("n_installed_clusters"),
                 F.sum("fail").cast("bigint").alias("n_failed_clusters")))


def status_mix_by_type(docs: DataFrame) -> DataFrame:
    """Current library statuses cross-tabulated by library type."""
    e = current_entries(docs).withColumn("status_norm", F.lower("status"))
    return (e.groupBy("lib_type", "status_norm")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.countDistinct("cluster_id").alias("n_clusters")))


def uri_scheme(value):
    """Text before the first `:` when it is non-empty and holds no `/`, else `(none)`."""
    head = F.substring_index(value, ":", 1)
    return F.when(value.contains(":") & (F.length(head) > 0) & ~head.contains("/"),
                  head).otherwise(F.lit("(none)"))


def scheme_breakdown(docs: DataFrame) -> DataFrame:
    """File-valued libraries by URI scheme and whether export would back them up."""
    e = (current_entries(docs).filter(F.col("is_string"))
         .select("cluster_id", "lib_value",
                 uri_scheme(F.col("lib_value")).alias("scheme"),
                 is_file_value(F.col("lib_value")).alias("eligible")))
    return (e.groupBy("scheme", "eligible")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.countDistinct("lib_value").alias("n_distinct_values"),
                 F.countDistinct("cluster_id").alias("n_clusters")))


def duplicate_libraries_on_cluster(docs: DataFrame) -> DataFrame:
    """Libraries listed at two or more positions of a cluster's current list."""
    e = current_entries(docs).filter(F.col("lib_type").isNotNull())
    return (e.groupBy("cluster_id", *IDENTITY)
            .agg(F.array_sort(F.collect_list("pos")).alias("positions"))
            .filter(F.size("positions") >= 2))


def failing_libraries_ranking(docs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` libraries failing on the most clusters (a top-k report)."""
    inv = fleet_library_inventory(docs).filter(F.col("n_failed_clusters") > 0)
    ordered = inv.orderBy(F.col("n_failed_clusters").desc(), "lib_type", "lib_value").limit(top)
    w = Window.orderBy(F.col("n_failed_clusters").desc(), "lib_type", "lib_value")
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "lib_type",
                          "lib_value", "n_failed_clusters", "n_clusters")


def failed_libraries(docs: DataFrame) -> DataFrame:
    """Every failed entry of every readable fetch, with its messages as the reason."""
    e = flatten_statuses(docs.select("fetch_id", "cluster_id", "fetched_at", "payload"))
    reason = F.when(F.size("messages") > 0, F.array_join("messages", "; "))
    return (e.filter(F.lower("status") == "failed")
            .select("fetch_id", "cluster_id", "fetched_at", "pos", "lib_type", "lib_value",
                    reason.alias("reason")))


def failure_reason_summary(docs: DataFrame) -> DataFrame:
    """Current failure reasons ranked by how many clusters report them."""
    from libvault.functions.text import strip_ws
    e = current_entries(docs).filter(is_failed(F.col("status")))
    first = F.when(F.size("messages") > 0, strip_ws(F.get(F.col("messages"), 0)))
    e = e.withColumn("reason", F.coalesce(first, F.lit("(none)")))
    return (e.groupBy("reason")
            .agg(F.countDistinct("cluster_id").alias("n_clusters"),
                 F.count(F.lit(1)).alias("n_entries"),
                 F.array_sort(F.collect_set("lib_type")).alias("lib_types")))


def export_candidates(entries: DataFrame) -> DataFrame:
    """Entries export copies: non-empty library, not failed, file-valued string."""
    return entries.filter(F.col("lib_type").isNotNull() & not_failed(F.col("status"))
                          & is_file_value(F.col("lib_value"), F.col("is_string")))


def missing_source_files(docs: DataFrame, storage: DataFrame) -> DataFrame:
    """Files clusters use now and export would copy, that storage no longer holds."""
    e = export_candidates(current_entries(docs)).withColumnRenamed("lib_value", "src")
    missing = e.join(storage.select(F.col("uri").alias("src")), "src", "left_anti")
    return (missing.groupBy("cluster_id", "src")
            .agg(F.min("lib_type").alias("lib_type"), F.count(F.lit(1)).alias("n_entries")))


def library_version_drift(docs: DataFrame) -> DataFrame:
    """Maven and PyPI packages pinned to different versions across current clusters."""
    e = (current_entries(docs)
         .filter(F.col("lib_type").isin("maven", "pypi") & ~F.col("is_string")))
    v = F.try_parse_json(F.col("lib_value"))
    field = F.when(F.col("lib_type") == "maven", F.lit("$.coordinates")).otherwise(F.lit("$.package"))
    member = F.try_variant_get(v, field, "variant")
    text = F.when(F.substring(F.to_json(member), 1, 1) == '"', member.cast("string"))
    e = e.select("cluster_id", "lib_type", text.alias("t")).filter(F.col("t").isNotNull())
    maven_pkg = F.regexp_extract("t", r"(?s)^(.*):[^:]*$", 1)
    maven_spec = F.substring_index("t", ":", -1)
    pypi_pkg = F.lower(F.regexp_replace(F.regexp_extract("t", r"(?s)^([^=<>~!]*)", 1),
                                        r"(?U)^\s+|\s+\z", ""))
    pypi_spec = F.regexp_extract("t", r"(?s)^[^=<>~!]*(.*)$", 1)
    is_maven = F.col("lib_type") == "maven"
    e = e.select("cluster_id", "lib_type",
                 F.when(is_maven, maven_pkg).otherwise(pypi_pkg).alias("package"),
                 F.when(is_maven, maven_spec).otherwise(pypi_spec).alias("spec"))
    return (e.groupBy("lib_type", "package")
            .agg(F.array_sort(F.collect_set("spec")).alias("specs"),
                 F.countDistinct("cluster_id").alias("n_clusters"))
            .withColumn("n_specs", F.size("specs").cast("bigint"))
            .filter(F.col("n_specs") >= 2)
            .select("lib_type", "package", "n_specs", "specs", "n_clusters"))
