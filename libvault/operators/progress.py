"""Install progress from status polls of target clusters.

A poll holds the status of every library on the target, in list order. The
completion test of a rollout is ``installed + failed = baseline - other``:
statuses that are neither installed, failed nor pending leave the
denominator, and the baseline is the library count taken before polling
(or, when that is missing, the size of the rollout's earliest poll).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.functions.status import count_other, count_status
from libvault.operators.common import whole_seconds


def dedupe_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id, keeping the first-received copy's values."""
    pick = F.max(F.struct(
        (-F.unix_micros("received_at")).alias("neg_received"),
        F.col("statuses"), F.col("rollout_id"), F.col("cluster_id"), F.col("poll_ts")))
    return (polls.groupBy("poll_id")
            .agg(pick.alias("p"), F.min("received_at").alias("first_received_at"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select("poll_id", "p.rollout_id", "p.cluster_id", "p.poll_ts", "p.statuses",
                    "first_received_at", "n_copies"))


def counted_polls(polls: DataFrame) -> DataFrame:
    """Distinct polls with a status list, with the four counts and the list size."""
    p = dedupe_polls(polls.filter(F.col("statuses").isNotNull()))
    return p.select(
        "poll_id", "rollout_id", "cluster_id", "poll_ts",
        count_status(F.col("statuses"), "installed").alias("installed"),
        count_status(F.col("statuses"), "failed").alias("failed"),
        count_status(F.col("statuses"), "pending").alias("pending"),
        count_other(F.col("statuses")).alias("other"),
        F.size("statuses").alias("size"))


def rollout_baselines(counted: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per rollout: its earliest poll and the baseline the completion test uses."""
    first = (counted.groupBy("rollout_id")
             .agg(F.min(F.struct("poll_ts", "poll_id", "size", "cluster_id")).alias("first")))
    b = baselines.select("rollout_id", F.col("baseline").alias("given"))
    j = first.join(b, "rollout_id", "left")
    return j.select("rollout_id", F.col("first.cluster_id").alias("first_cluster_id"),
                    F.col("first.poll_ts").alias("first_poll_ts"),
                    F.coalesce(F.col("given"), F.col("first.size").cast("bigint")).alias("baseline"))


def install_progress(polls: DataFrame, baselines: DataFrame) -> DataFrame:
    """Counts and the completion test at every distinct poll of every rollout."""
    c = counted_polls(polls)
    b = rollout_baselines(c, baselines).select("rollout_id", "baseline")
    j = c.join(b, "rollout_id")
    denominator = F.col("baseline") - F.col("other")
    return j.select("poll_id", "rollout_id", "cluster_id", "poll_ts", "installed", "failed",
                    "pending", "other", "baseline", denominator.alias("denominator"),
                    ((F.col("installed") + F.col("failed")) == denominator).alias("complete"),
                    "size")


def _rollout_facts(polls: DataFrame, baselines: DataFrame) -> DataFrame:
    p = install_progress(polls, baselines)
    done = F.when(F.col("complete"), F.struct("poll_ts", "poll_id", "installed", "failed",
                                              "denominator"))
    return (p.groupBy("rollout_id")
            .agg(F.min(F.struct("poll_ts", "poll_id", "cluster_id")).alias("first"),
                 F.max(F.struct("poll_ts", "poll_id", "installed", "failed", "pending", "other",
                                "size")).alias("last"),
                 F.count(F.lit(1)).alias("n_polls"),
                 F.min(done).alias("done"),
                 F.max((F.col("size") != F.col("baseline")).cast("int")).alias("drift"),
                 F.first("baseline").alias("baseline")))


def rollout_kinds(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """rollout_id to `restore` or `manual`, by which request table holds the id; `restore` if both do."""
    r = requests.select(F.col("request_id").alias("rollout_id"), F.lit("restore").alias("kind"))
    m = specs.select(F.col("request_id").alias("rollout_id")).distinct().withColumn(
        "kind", F.lit("manual"))
    return r.unionByName(m).groupBy("rollout_id").agg(F.max("kind").alias("kind"))


def rollout_summary(polls: DataFrame, baselines: DataFrame, requests: DataFrame,
                    specs: DataFrame) -> DataFrame:
    """Kind, polling span, completion and final counts of every rollout."""
    f = _rollout_facts(polls, baselines).join(rollout_kinds(requests, specs), "rollout_id", "left")
    return f.select(
        "rollout_id", F.coalesce("kind", F.lit("unknown")).alias("kind"),
        F.col("first.cluster_id").alias("cluster_id"),
        F.col("first.poll_ts").alias("first_poll_ts"), F.col("last.poll_ts").alias("last_poll_ts"),
        "n_polls", F.col("done.poll_ts").alias("completed_at"),
        whole_seconds(F.col("done.poll_ts"), F.col("first.poll_ts")).alias("seconds_to_complete"),
        F.col("last.installed").alias("last_installed"), F.col("last.failed").alias("last_failed"),
        F.col("last.pending").alias("last_pending"))


def install_completion(polls: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per rollout: polls counted and the earliest complete poll with its counts."""
    f = _rollout_facts(polls, baselines)
    return f.select("rollout_id", F.col("first.cluster_id").alias("cluster_id"), "n_polls",
                    F.col("done.poll_ts").alias("completed_at"),
                    F.col("done.installed").alias("installed"),
                    F.col("done.failed").alias("failed"),
                    F.col("done.denominator").alias("denominator"))


def completing_polls(progress: DataFrame) -> DataFrame:
    """Per completed rollout, the time and id of its earliest complete poll."""
    first = (progress.filter("complete").groupBy("rollout_id")
             .agg(F.min(F.struct("poll_ts", "poll_id")).alias("done")))
    return first.select("rollout_id", "done")


def stalled_rollouts(polls: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rollouts with no complete poll, and what was still open at the last poll."""
    f = _rollout_facts(polls, baselines).filter(F.col("done").isNull())
    return f.select("rollout_id", F.col("first.cluster_id").alias("cluster_id"), "n_polls",
                    whole_seconds(F.col("last.poll_ts"), F.col("first.poll_ts")).alias("polled_seconds"),
                    F.col("last.pending").alias("last_pending"), F.col("last.other").alias("last_other"),
                    F.col("last.size").alias("last_size"), (F.col("drift") == 1).alias("size_changed"))


def late_poll_report(polls: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per target cluster: how late polls arrive, counting each poll at its first arrival."""
    p = dedupe_polls(polls)
    delay = F.unix_micros("first_received_at") - F.unix_micros("poll_ts")
    p = p.select("cluster_id", delay.alias("delay"))
    return (p.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n_polls"),
                 F.count(F.when(F.col("delay") > late_after_seconds * 1_000_000, 1)).alias("n_late"),
                 F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))
            .withColumn("late_share", (F.col("n_late") / F.col("n_polls")).cast("double")))


def baseline_drift(polls: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rollouts whose target's list size left the recorded baseline during polling."""
    c = counted_polls(polls)
    b = baselines.filter(F.col("baseline").isNotNull()).select("rollout_id", "cluster_id", "baseline")
    j = c.select("rollout_id", "poll_ts", "size").join(b, "rollout_id")
    drift = F.col("size") != F.col("baseline")
    return (j.groupBy("rollout_id", "cluster_id", "baseline")
            .agg(F.min("size").alias("min_size"), F.max("size").alias("max_size"),
                 F.min(F.when(drift, F.col("poll_ts"))).alias("first_drift_ts"))
            .filter(F.col("first_drift_ts").isNotNull()))


def install_duration_percentiles(polls: DataFrame, baselines: DataFrame, requests: DataFrame,
                                 specs: DataFrame, percentiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of seconds to complete, per request kind.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    the rank error is bounded by 1/``accuracy`` of the count without sorting.
    """
    s = rollout_summary(polls, baselines, requests, specs)
    s = s.filter(F.col("completed_at").isNotNull() & F.col("kind").isin("restore", "manual"))
    ps = list(percentiles)
    agg = (s.groupBy("kind")
           .agg(F.percentile_approx(F.col("seconds_to_complete").cast("double"),
                                    ps, accuracy).alias("values"),
                F.count(F.lit(1)).alias("n")))
    return agg.select("kind", F.posexplode("values").alias("i", "seconds"), "n").select(
        "kind", F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("seconds").cast("double").alias("seconds"), "n")


def progress_per_minute(polls: DataFrame) -> DataFrame:
    """Install activity per target cluster in tumbling one-minute windows."""
    p = dedupe_polls(polls)
    st = F.coalesce(F.col("statuses"), F.array().cast("array<string>"))
    p = p.select("cluster_id", "rollout_id", F.window("poll_ts", "1 minute").start.alias("window_start"),
                 count_status(st, "installed").alias("installed"),
                 count_status(st, "failed").alias("failed"),
                 count_status(st, "pending").alias("pending"))
    return (p.groupBy("cluster_id", "window_start")
            .agg(F.count(F.lit(1)).alias("n_polls"),
                 F.countDistinct("rollout_id").alias("n_rollouts"),
                 F.sum("installed").alias("installed"), F.sum("failed").alias("failed"),
                 F.sum("pending").alias("pending")))


def rollout_alerts(polls: DataFrame) -> DataFrame:
    """Per rollout, the first poll that shows a failed library."""
    p = counted_polls(polls)
    first = (p.filter(F.col("failed") > 0).groupBy("rollout_id")
             .agg(F.min(F.struct("poll_ts", "poll_id", "failed", "cluster_id")).alias("a")))
    return first.select("rollout_id", F.col("a.cluster_id").alias("cluster_id"),
                        F.col("a.poll_ts").alias("first_failed_ts"), F.col("a.failed").alias("failed"))
