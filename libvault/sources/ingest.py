"""Ingest raw status responses into a flat library table plus a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.session import path_exists, saved, scratch_path
from libvault.sources.status_docs import flatten_statuses, quarantine_status_docs

FLAT_SCHEMA = ("fetch_id bigint, cluster_id string, fetched_at timestamp, pos int, "
               "lib_type string, lib_value string, is_string boolean, status string, "
               "status_norm string, messages array<string>, fetch_date date")
QUARANTINE_SCHEMA = "fetch_id bigint, cluster_id string, fetched_at timestamp, reason string, fetch_date date"


def _replace_fetches(rows: DataFrame, fetches: DataFrame, path: str, schema: str, present: str) -> None:
    """Write ``rows`` in place of all stored rows of ``fetches``; other fetches stay.

    Days are overwritten whole, so the touched days are first put together in the
    work folder, from the new rows and the other fetches' stored rows. A day of
    which nothing is left gets one row with a null ``present`` column, because
    only days with rows are overwritten; readers skip it.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        days, ids = fetches.select("fetch_date").distinct().alias("d"), fetches.select("fetch_id").distinct().alias("i")
        stored = (spark.read.schema(schema).parquet(path).alias("s")
                  .join(days, F.col("s.fetch_date").eqNullSafe(F.col("d.fetch_date")), "left_semi"))
        others = (stored.filter(F.col(present).isNotNull())
                  .join(ids, F.col("s.fetch_id").eqNullSafe(F.col("i.fetch_id")), "left_anti"))
        rows = saved(rows.unionByName(others), "touched-days")
        filled = rows.select("fetch_date").distinct().alias("f")
        empty = stored.select("fetch_date").distinct().alias("e").join(
            filled, F.col("e.fetch_date").eqNullSafe(F.col("f.fetch_date")), "left_anti")
        rows = rows.unionByName(empty, allowMissingColumns=True)
    (rows.sortWithinPartitions("fetch_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("fetch_date").parquet(path))


def write_flat_statuses(docs: DataFrame, flat_path: str, quarantine_path: str) -> None:
    """Write the flat table and the quarantine, both partitioned by fetch date.

    A fetch that was stored before is replaced, all others stay, so batches may
    share days, arrive late or be run again.
    """
    # Range-partition the raw documents by (fetch date, fetch id) before parsing:
    # a busy day is split over several tasks, and each task holds a contiguous
    # slice of days, so it writes one file for each of only a few dates.
    day = F.to_date("fetched_at")
    fetches = docs.select("fetch_id", day.alias("fetch_date"))
    spread = docs.select("fetch_id", "cluster_id", "fetched_at", "payload").repartitionByRange(day, "fetch_id")
    flat = flatten_statuses(spread).withColumn("status_norm", F.lower("status")).withColumn("fetch_date", day)
    _replace_fetches(flat, fetches, flat_path, FLAT_SCHEMA, "pos")
    bad = quarantine_status_docs(docs).withColumn("fetch_date", day)
    _replace_fetches(bad, fetches, quarantine_path, QUARANTINE_SCHEMA, "reason")


def read_flat_statuses(spark: SparkSession, flat_path: str) -> DataFrame:
    """The stored library rows of all fetches."""
    return spark.read.schema(FLAT_SCHEMA).parquet(flat_path).filter(F.col("pos").isNotNull())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The stored unreadable fetches, each with its reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).filter(F.col("reason").isNotNull())


def ingest_status_docs(spark: SparkSession, docs: DataFrame, location: str | None = None) -> DataFrame:
    """Ingest ``docs`` under ``location`` (a new work folder by default) and read the flat table back."""
    base = location or scratch_path(spark, "status_ingest")
    write_flat_statuses(docs, f"{base}/library_status", f"{base}/quarantine")
    return read_flat_statuses(spark, f"{base}/library_status").drop("fetch_date")
