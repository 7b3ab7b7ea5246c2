"""Saving and loading snapshot manifests, as a partitioned table or as one file each.

A manifest is a cluster's whole status document for one snapshot date. The
table layout keeps one JSON-lines file per ``snapshot_date=<d>/cluster_dir=<dir>``
folder. The tasks write these files themselves, so many folders do not wait for one
commit. A rerun on the same day replaces only the manifests it writes. Reading declares the schema, so folder names such as
`007` stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.functions.docs import is_valid_json, statuses_length
from libvault.operators.common import strict_date
from libvault.session import path_exists
from libvault.sources.artifacts import map_uri
from libvault.sources.exact_files import read_files, write_files

MANIFEST_TABLE_SCHEMA = ("cluster_id string, cluster_name string, payload string, "
                         "snapshot_date date, cluster_dir string")
# Characters that Spark writes as %XX in the names of partition folders.
SPECIAL = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def _one_per_folder(docs: DataFrame) -> DataFrame:
    winner = F.max(F.struct("cluster_id", "cluster_name", "payload")).alias("w")
    return docs.groupBy("snapshot_date", "cluster_dir").agg(winner).select(
        "w.*", "snapshot_date", "cluster_dir")


def _partition(name: str) -> Column:
    """The folder ``name=value`` of a column's value, escaped as Spark's readers expect it."""
    value = F.col(name).cast("string")
    escaped = F.array_join(F.transform(F.split(value, ""), lambda c: F.when(
        c.rlike(SPECIAL), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c)), "")
    return F.concat(F.lit(f"{name}="), F.when(value != "", escaped).otherwise("__HIVE_DEFAULT_PARTITION__"))


def write_manifests(docs: DataFrame, path: str) -> None:
    """Save documents with `cluster_dir`, `snapshot_date`, `cluster_id`,
    `cluster_name` and `payload`, skipping those with no libraries.

    Clusters whose names map to one folder share its manifest: the greatest
    `cluster_id` wins, as it does for copied files of one name. A table that was begun by
    Spark's own partitioned writer is continued by it, since its files have other names.
    """
    keep = docs.filter(is_valid_json(F.col("payload"))
                       & (F.coalesce(statuses_length(F.col("payload")), F.lit(0)) > 0))
    chosen = _one_per_folder(keep)
    if path_exists(docs.sparkSession, f"{path}/_SUCCESS"):
        (chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", "cluster_dir").json(path))
        return
    files = chosen.select(
        F.concat_ws("/", _partition("snapshot_date"), _partition("cluster_dir"), F.lit("manifest.json")).alias("path"),
        F.concat(F.to_json(F.struct("cluster_id", "cluster_name", "payload")), F.lit("\n")).alias("text"))
    write_files(files.repartition(docs.sparkSession.sparkContext.defaultParallelism * 4, "path"), path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Load saved manifests with their folder, date and file (`manifest_path`), as restores need them."""
    return spark.read.schema(MANIFEST_TABLE_SCHEMA).json(path).select(
        "*", F.col("_metadata.file_path").alias("manifest_path"))


def manifest_rows(manifests: DataFrame) -> DataFrame:
    """Loaded manifests as result rows: the document and its list length."""
    return manifests.select(
        "cluster_dir", "snapshot_date", "cluster_id", "cluster_name",
        F.col("payload").alias("payload_json"),
        statuses_length(F.col("payload")).cast("int").alias("n_libraries"))


def write_manifest_files(docs: DataFrame, root: str, uri_map: dict[str, str] | None = None,
                         rank: tuple[str, ...] = ("cluster_id", "cluster_name")) -> DataFrame:
    """Save each document as `<root>/<cluster_dir>/<yyyy-MM-dd>/<cluster_dir>.json`.

    The layout that other tools expect: one file per folder and date, holding the
    document as it is. Documents that list nothing are skipped. Of several for one file
    the one with the greatest ``rank`` columns is kept. Saving the same documents again
    changes nothing. ``uri_map`` says where the root is reachable, as for the file copy.

    Returns one row per document to save: `cluster_id`, `cluster_dir`, `snapshot_date`, `path`,
    `written`, and `error` for folders that lead out of the root, which are refused.
    """
    keep = docs.filter(is_valid_json(F.col("payload"))
                       & (F.coalesce(statuses_length(F.col("payload")), F.lit(0)) > 0))
    folder = F.col("cluster_dir")
    path = F.concat_ws("/", folder, F.date_format("snapshot_date", "yyyy-MM-dd"), F.concat(folder, F.lit(".json")))
    outside = F.exists(F.split(folder, "/"), lambda part: part.isin("", ".", ".."))
    chosen = keep.groupBy("snapshot_date", "cluster_dir").agg(
        F.max(F.struct(*rank, "payload")).alias("w")).select("cluster_dir", "snapshot_date", path.alias("path"),
                                                            outside.alias("outside"), F.col("w.payload").alias("text"))
    write_files(chosen.filter(~F.col("outside")), map_uri(root, uri_map) if uri_map else root)
    named = keep.filter(folder.isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "cluster_id", "cluster_dir", "snapshot_date", F.concat(F.lit(root.rstrip("/") + "/"), path).alias("path"),
        (~outside).alias("written"))
    return named.distinct().withColumn("error", F.when(~F.col("written"), "leaves the backup root"))


def read_manifest_files(spark: SparkSession, location: str) -> DataFrame:
    """Load manifests from the file layout: `manifest_path`, `cluster_dir`, `snapshot_date`, `payload`.

    Everything comes from the files alone. A manifest is a file named after its own
    folder, as ``write_manifest_files`` names it; other files are left out. The folder name is
    in the path twice, so its length, and with it names that hold a `/`, follow from the path's.
    """
    path = F.col("path")
    size = F.floor((F.length(path) - len("/yyyy-MM-dd/.json")) / 2).cast("int")
    folder = F.substring(path, F.lit(1), size)
    day = F.substring(path, size + 2, F.lit(10))
    fits = path == F.concat_ws("/", folder, day, F.concat(folder, F.lit(".json")))
    return (read_files(spark, location).filter((size > 0) & fits)
            .select(F.concat(F.lit(location.rstrip("/") + "/"), path).alias("manifest_path"),
                    folder.alias("cluster_dir"), strict_date(day).alias("snapshot_date"),
                    F.col("text").alias("payload"))
            .filter("snapshot_date is not null"))


def manifest_file_layout(manifests: DataFrame, root: str, refused_path: str) -> DataFrame:
    """Save manifests under ``root`` in the file layout and load them back from the files.

    Folder names that could lead out of the root (empty, `.`, or holding `/`, `\\` or `..`)
    are refused and written to the table ``refused_path`` with their manifest's path.
    Of manifests for one file the newest is kept.
    """
    spark = manifests.sparkSession
    folder = F.col("cluster_dir")
    unsafe = folder.isin("", ".") | folder.contains("/") | folder.contains("\\") | folder.contains("..")
    manifests.filter(unsafe).select("manifest_path", "cluster_dir", "snapshot_date").write.parquet(refused_path)
    write_manifest_files(manifests.filter(~unsafe), root, rank=("written_at", "manifest_path"))
    found = read_manifest_files(spark, root)
    return found.select(F.expr(f"substring(manifest_path, {len(root.rstrip('/')) + 2})").alias("file_path"),
                        "cluster_dir", "snapshot_date", F.col("payload").alias("payload_json"),
                        statuses_length(F.col("payload")).cast("bigint").alias("n_libraries"))
