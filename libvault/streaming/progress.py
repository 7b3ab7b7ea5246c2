"""Install progress, fleet activity and failure alerts, kept current as polls stream in.

Two streaming aggregations, both in Spark's own state store:

1. By `poll_id`: the copy of each poll that was received first (ties: the greater status
   list), and every rollout or window that a copy named.
2. By rollout (or cluster and minute): the counts of its polls, each as often as the first
   step sent it, with the time of the batch. The newest entry of each poll counts. Entries
   of earlier batches give the summary that was sent before, so a summary is sent on only
   if it differs from the last one.

The streamed result equals the batch answer in any order of arrival. No watermark drops
late polls. Each batch's summaries are written under its id, so a batch that is repeated
after a restart rewrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.functions.status import count_other, count_status
from libvault.streaming.sink import VersionedUpsert, chained_state, read_current, run_available

# Times are microseconds since 1970 in state and in stored summaries.
POLL = ("poll_ts", "poll_id", "rollout_id", "cluster_id", "installed", "failed", "pending", "other", "size", "given")
PROGRESS = ("cluster_id string, n_polls bigint, completed_at bigint, installed bigint, failed bigint, "
            "denominator bigint")
MINUTE = "n_polls bigint, n_rollouts bigint, installed bigint, failed bigint, pending bigint"
ALERT = "cluster_id string, first_failed_ts bigint, failed bigint"


def first_copies(polls: DataFrame, key: Column, with_statuses_only: bool) -> DataFrame:
    """Per `poll_id` the counts of its first copy, one row for each ``key`` that any copy had.

    ``key`` is a struct of columns with names of their own. `here` says whether the first
    copy has that key; elsewhere the poll must be forgotten. `n_copies` grows each time
    a poll is sent again.
    """
    if with_statuses_only:
        polls = polls.filter(F.col("statuses").isNotNull())
    copy = F.struct((-F.unix_micros("received_at")).alias("neg"), "statuses", "rollout_id", "cluster_id",
                    "poll_ts", key.alias("key"))
    kept = polls.groupBy("poll_id").agg(F.max(copy).alias("p"), F.collect_set(key).alias("keys"),
                                        F.count(F.lit(1)).alias("n_copies"))
    listed = F.coalesce("p.statuses", F.array().cast("array<string>"))
    return kept.select(
        "poll_id", "n_copies", "p.rollout_id", "p.cluster_id", F.unix_micros("p.poll_ts").alias("poll_ts"),
        *[count_status(listed, name).alias(name) for name in ("installed", "failed", "pending")],
        count_other(listed).alias("other"), F.size(listed).cast("bigint").alias("size"),
        F.col("p.key").alias("own"), F.explode("keys").alias("key")
    ).withColumn("here", F.col("key") == F.col("own")).select("*", "key.*").drop("key", "own")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once per row, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), 0)


def _count(polls: Column) -> Column:
    return F.size(polls).cast("bigint")


def completion(polls: Column) -> Column:
    """A rollout's polls counted, and its earliest complete poll with its counts."""
    def found(first: Column, baseline: Column) -> Column:
        done = F.array_min(F.filter(polls, lambda p: p["installed"] + p["failed"] == baseline - p["other"]))
        return _once(done, lambda d: F.struct(first["cluster_id"], _count(polls), d["poll_ts"], d["installed"],
                                              d["failed"], baseline - d["other"]))
    return _once(F.array_min(polls), lambda first: _once(
        F.coalesce(first["given"], first["size"]), lambda baseline: found(first, baseline)))


def minute(polls: Column) -> Column:
    """Polls, rollouts and status counts of one window."""
    def total(name: str) -> Column:
        return F.aggregate(polls, F.lit(0).cast("bigint"), lambda n, p: n + p[name])
    return F.struct(_count(polls), _count(F.array_distinct(F.transform(polls, lambda p: p["rollout_id"]))),
                    *[total(name) for name in ("installed", "failed", "pending")])


def alert(polls: Column) -> Column:
    """The first poll that shows a failed library, if any."""
    return _once(F.array_min(F.filter(polls, lambda p: p["failed"] > 0)), lambda first: F.when(
        first.isNotNull(), F.struct(first["cluster_id"], first["poll_ts"], first["failed"])))


def _newest(entries: Column) -> Column:
    """The polls of a key, each by the newest of its entries."""
    def last(ordered: Column) -> Column:
        return F.filter(ordered, lambda e, i: e["here"] & (
            (i + 1 == F.size(ordered)) | ~F.get(ordered, i + 1)["poll_id"].eqNullSafe(e["poll_id"])))
    return F.transform(_once(F.sort_array(entries), last), lambda e: e["poll"])


def _run(spark: SparkSession, polls: DataFrame, work: str, keys: str, summary: Callable[[Column], Column],
         schema: str) -> DataFrame:
    """Run the stream over all polls that have arrived, and read what is current."""
    names = [c.split()[0] for c in keys.split(", ")]
    if "given" not in polls.columns:
        polls = polls.withColumn("given", F.lit(None).cast("bigint"))
    entry = F.struct("poll_id", "n_copies", "here", "batch", F.struct(*POLL).alias("poll"))
    known = (polls.withColumn("batch", F.current_timestamp()).groupBy(*names)
             .agg(F.collect_list(entry).alias("entries")).withColumn("now", F.current_timestamp()))
    earlier = F.filter("entries", lambda e: e["batch"] != F.col("now"))
    types = ", ".join(c.replace(" ", ": ") for c in schema.split(", "))

    def summed(entries: Column) -> Column:
        return _once(_newest(entries), lambda polls: F.when(F.size(polls) > 0, summary(polls))).cast(f"struct<{types}>")

    changed = known.select(*names, summed(F.col("entries")).alias("new"), summed(earlier).alias("old")).filter(~F.col("new").eqNullSafe(F.col("old")))
    current = changed.select(*names, "new.*", F.col("new").isNull().alias("gone"))
    with chained_state(spark):
        query = current.writeStream.outputMode("update").foreachBatch(VersionedUpsert(f"{work}/out"))
        run_available(query, f"{work}/checkpoint")
    found = read_current(spark, f"{work}/out", f"{keys}, {schema}, gone boolean", names).filter(~F.col("gone")).drop("gone")
    times = {c: F.timestamp_micros(c) for c in ("completed_at", "first_failed_ts", "window_start") if c in found.columns}
    return found.withColumns(times)


def run_progress_stream(spark: SparkSession, polls: DataFrame, baselines: DataFrame, work: str) -> DataFrame:
    """Per-rollout completion as in the batch job, maintained by a stream."""
    given = baselines.select("rollout_id", F.col("baseline").alias("given"))
    rows = first_copies(polls, F.struct(F.col("rollout_id").alias("rollout")), True).join(given, "rollout_id", "left")
    return _run(spark, rows, work, "rollout bigint", completion, PROGRESS).withColumnRenamed("rollout", "rollout_id")


def run_minute_stream(spark: SparkSession, polls: DataFrame, work: str) -> DataFrame:
    """One-minute activity per target cluster, maintained by a stream."""
    key = F.struct(F.col("cluster_id").alias("cluster"), F.unix_micros(F.date_trunc("minute", "poll_ts")).alias("window_start"))
    rows = first_copies(polls, key, False)
    return _run(spark, rows, work, "cluster string, window_start bigint", minute, MINUTE).withColumnRenamed(
        "cluster", "cluster_id")


def run_alert_stream(spark: SparkSession, polls: DataFrame, work: str) -> DataFrame:
    """First failing poll per rollout; an alert is written again only when it changes."""
    rows = first_copies(polls, F.struct(F.col("rollout_id").alias("rollout")), True)
    return _run(spark, rows, work, "rollout bigint", alert, ALERT).withColumnRenamed("rollout", "rollout_id")
