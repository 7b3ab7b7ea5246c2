"""Each cluster's current library list, upserted as status responses stream in.

State is one row per cluster: the newest readable fetch seen so far, chosen
by (fetched_at, fetch_id) and not by arrival, so a late, older response never
replaces a newer one. Each micro-batch rewrites only the clusters whose
current fetch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.functions.docs import entry_columns, is_valid_json, library_statuses
from libvault.streaming.sink import VersionedUpsert, read_current, run_available

INVENTORY_SCHEMA = ("cluster_id string, fetch_id bigint, fetched_at timestamp, pos int, "
                    "lib_type string, lib_value string, status_norm string")


def current_fetch_stream(docs: DataFrame) -> DataFrame:
    """Streaming newest readable fetch per cluster (payload kept in state)."""
    valid = docs.filter(is_valid_json(F.col("payload")))
    return (valid.groupBy("cluster_id")
            .agg(F.max(F.struct("fetched_at", "fetch_id", "payload")).alias("cur"))
            .select("cluster_id", "cur.fetch_id", "cur.fetched_at", "cur.payload"))


def inventory_rows(current: DataFrame) -> DataFrame:
    """Library rows of changed clusters; a cluster with an empty list gets one
    tombstone row with a null `pos`, which clears its earlier rows."""
    rows = current.select("cluster_id", "fetch_id", "fetched_at",
                          F.posexplode_outer(library_statuses(F.col("payload"))).alias("pos", "entry"))
    cols = entry_columns(F.col("entry"))
    return rows.select("cluster_id", "fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                       cols[0], cols[1], F.lower(cols[3]).alias("status_norm"))


class InventoryUpsert(VersionedUpsert):
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(inventory_rows(batch), batch_id)


def run_inventory_stream(spark: SparkSession, docs: DataFrame, out_path: str,
                         checkpoint: str) -> DataFrame:
    q = (current_fetch_stream(docs).writeStream.outputMode("update")
         .foreachBatch(InventoryUpsert(out_path)))
    run_available(q, checkpoint)
    return read_current(spark, out_path, INVENTORY_SCHEMA, ["cluster_id"], tombstone="pos")
