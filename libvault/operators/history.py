"""Presence history: when each library was on each cluster, as validity intervals.

Fetches of a cluster are numbered in (fetched_at, fetch_id) order with a
global, range-partitioned sequence, so a cluster fetched far more often than
the rest still spreads over many tasks. A library's run starts at a fetch
whose predecessor lacks it and ends at a fetch whose successor lacks it;
starts and ends of one (cluster, library) are paired by rank, again with a
global sequence instead of a per-group window.

The history table is partitioned by a hash bucket of the cluster. Merging new
fetches recomputes only the buckets they touch from the full fetch log, so a
late fetch can reopen or split an interval, and merging the same fetches
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.functions.docs import is_valid_json
from libvault.operators.common import with_sequence
from libvault.session import materialize, path_exists, saved, shuffle_joined
from libvault.sources.status_docs import flatten_statuses

KEY = ["cluster_id", "lib_type", "lib_value"]
HISTORY_SCHEMA = ("cluster_id string, lib_type string, lib_value string, valid_from timestamp, "
                  "valid_to timestamp, n_fetches bigint")
FETCH_LOG_SCHEMA = "fetch_id bigint, cluster_id string, fetched_at timestamp, payload string, bucket int"


def _ranked_within(df: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    g = with_sequence(df, group + [order], "_g")
    base = g.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return g.join(shuffle_joined(base), group).withColumn(name, F.col("_g") - F.col("_g0")).drop("_g", "_g0")


def library_presence_history(docs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive readable fetches holding each library."""
    valid = docs.filter(is_valid_json(F.col("payload"))).select(
        "cluster_id", "fetch_id", "fetched_at", "payload")
    fetches = with_sequence(valid.select("cluster_id", "fetched_at", "fetch_id"),
                            ["cluster_id", "fetched_at", "fetch_id"], "g")
    bounds = fetches.groupBy("cluster_id").agg(F.min("g").alias("g0"), F.max("g").alias("g1"))
    fetches = fetches.join(shuffle_joined(bounds), "cluster_id").select(
        "cluster_id", "fetch_id", "fetched_at", (F.col("g") - F.col("g0")).alias("s"),
        (F.col("g1") - F.col("g0")).alias("last_s"))
    items = (flatten_statuses(valid.select("fetch_id", "payload"))
             .filter(F.col("lib_type").isNotNull())
             .select("fetch_id", "lib_type", "lib_value").distinct())
    pres = items.join(shuffle_joined(fetches.select("fetch_id", "cluster_id", "s", "fetched_at")), "fetch_id")
    pres = pres.select(*KEY, "s", "fetched_at")
    shifted_up = pres.select(*KEY, (F.col("s") + 1).alias("s"))
    shifted_down = pres.select(*KEY, (F.col("s") - 1).alias("s"))
    starts = pres.join(shuffle_joined(shifted_up), KEY + ["s"], "left_anti")
    ends = pres.join(shuffle_joined(shifted_down), KEY + ["s"], "left_anti").select(*KEY, F.col("s").alias("e"))
    starts = _ranked_within(starts, KEY, "s", "k")
    ends = _ranked_within(ends, KEY, "e", "k")
    runs = starts.join(shuffle_joined(ends), KEY + ["k"])
    after = fetches.select("cluster_id", F.col("s").alias("next_s"), F.col("fetched_at").alias("valid_to"))
    runs = runs.withColumn("next_s", F.col("e") + 1).join(shuffle_joined(after), ["cluster_id", "next_s"], "left")
    return runs.select(*KEY, F.col("fetched_at").alias("valid_from"), "valid_to",
                       (F.col("e") - F.col("s") + 1).alias("n_fetches"))


def _bucket(col, buckets: int):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def merge_presence_history(spark: SparkSession, new_docs: DataFrame, fetch_log: str,
                           history: str, buckets: int = 64) -> DataFrame:
    """Merge ``new_docs`` into the fetch log and the history table; return the history.

    Fetches already in the log are not added again. A third table beside the
    history says how many logged fetches of each bucket the history covers; it
    is written last. Every bucket whose log holds another number is recomputed
    from all of its logged fetches, also when an earlier run broke off half-way.
    """
    fresh = new_docs.select("fetch_id", "cluster_id", "fetched_at", "payload").withColumn(
        "bucket", _bucket(F.col("cluster_id"), buckets))
    if path_exists(spark, fetch_log):
        logged = spark.read.schema(FETCH_LOG_SCHEMA).parquet(fetch_log)
        fresh = fresh.join(logged.select("fetch_id"), "fetch_id", "left_anti")
    saved(fresh, "new-fetches").write.mode("append").partitionBy("bucket").parquet(fetch_log)
    logged = spark.read.schema(FETCH_LOG_SCHEMA).parquet(fetch_log)
    stale = logged.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_logged"))
    covered = f"{history.rstrip('/')}_covered"
    if path_exists(spark, covered):
        stale = stale.join(spark.read.schema("n_logged bigint, bucket int").parquet(covered),
                           ["bucket", "n_logged"], "left_anti")
    stale = materialize(stale)
    affected = logged.join(stale, "bucket", "left_semi")
    h = library_presence_history(affected.drop("bucket")).withColumn(
        "bucket", _bucket(F.col("cluster_id"), buckets))
    for rows, path in ((h, history), (stale, covered)):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path))
    return spark.read.schema(HISTORY_SCHEMA + ", bucket int").parquet(history).drop("bucket")
