"""Bounded-memory summaries: distinct counts per day and heavy-hitter libraries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.sources.status_docs import flatten_statuses


def approx_distinct_libraries(docs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct libraries and clusters per UTC day of fetch.

    HyperLogLog sketches (``hll_sketch_agg``) are built per partition and
    merged, so memory per group is fixed (2^lg_k registers) whatever the
    volume; at lg_k = 14 the relative standard error is below 1%, and small
    counts are kept exactly in the sketch's list mode. A library is hashed to
    one 64-bit value, so the sketch sees (type, value) as one key.
    """
    e = flatten_statuses(docs.select("cluster_id", "fetched_at", "payload"), outer=True)
    key = F.when(F.col("lib_type").isNotNull(), F.xxhash64("lib_type", "lib_value"))
    return (e.select(F.to_date("fetched_at").alias("day"), "cluster_id", key.alias("lib"))
            .groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("lib", lg_k)).cast("double").alias("libraries"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("cluster_id", lg_k)).cast("double")
                 .alias("clusters")))


def heavy_hitter_libraries(docs: DataFrame, report: float = 0.01, error: float = 0.005) -> DataFrame:
    """Libraries making up at least ``report`` of all listed entries, in one pass.

    ``approx_top_k`` keeps a frequent-items summary of fixed size per partition
    and merges them. Its estimates are off by at most 3.5 / (tracked items) of
    all entries, which is kept below ``error`` / 2: every library at or above
    ``report`` is returned, and none below ``report`` - ``error``.
    """
    e = flatten_statuses(docs.select("payload")).filter(F.col("lib_type").isNotNull())
    floor = report - error / 2
    most, tracked = math.ceil(2 / floor), math.ceil(8 / error)
    top = (e.select(F.to_json(F.struct("lib_type", "lib_value")).alias("library"))
           .agg(F.expr(f"approx_top_k(library, {most}, {max(most, tracked)})").alias("top"),
                F.count(F.lit(1)).alias("total")))
    found = top.select("total", F.explode("top").alias("t")).filter(
        F.col("t.count") >= F.lit(floor) * F.col("total"))
    library = F.from_json("t.item", "lib_type string, lib_value string")
    return found.select(library.alias("l"), F.col("t.count").alias("est_entries")).select(
        "l.*", "est_entries")
