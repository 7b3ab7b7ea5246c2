"""The audit messages export and import runs emit, in emission order.

Events are rows with an order key; ``with_sequence`` turns the order into a
dense `seq`, which the audit rows use to keep record times in order. Message
texts follow the established log format so old and new history parse alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libvault.functions.docs import is_valid_json, statuses_length
from libvault.operators.audit import (
    COMPLETED,
    EXPORT_FINISHED,
    EXPORT_STARTED,
    IMPORT_FINISHED,
    IMPORT_LOCATION,
    IMPORT_STARTED,
    JSON_EXPORTED,
    LIBRARY_EXPORT_FAILED,
    LIBRARY_EXPORTED,
    STATUS_FAILED,
)
from libvault.operators.common import is_failed
from libvault.operators.progress import completing_polls

ORDER = ["o_group", "o_key", "o_step", "o_pos", "o_tie", "o_sub"]
LAST = 2 ** 62


def _event(o_group, o_key, o_step, o_pos, o_sub, message: Column, o_tie=0, **extra) -> list[Column]:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    cols = [lit(o_group).cast("bigint").alias("o_group"), lit(o_key).cast("string").alias("o_key"),
            lit(o_step).cast("int").alias("o_step"), lit(o_pos).cast("bigint").alias("o_pos"),
            lit(o_tie).cast("bigint").alias("o_tie"), lit(o_sub).cast("int").alias("o_sub"), message.alias("message")]
    cols += [lit(v).alias(k) for k, v in extra.items()]
    return cols


def export_events(chosen: DataFrame, docs: DataFrame, entries: DataFrame, copies: DataFrame,
                  manifest_root: str) -> DataFrame:
    """Messages of one export run.

    ``chosen`` has `cluster_id`, `cluster_name`, `cluster_dir` and `sel_order`;
    ``docs`` the chosen clusters' documents (`cluster_id`, `payload`);
    ``entries`` their flattened rows; ``copies`` the planned copies with
    `cluster_id`, `pos`, `dst`, `outcome` and `error`. Per cluster: the start
    line, the manifest line when its list is non-empty, then per library a
    status-failure line or a copy line; one final line ends the run. A file
    whose destination another file takes is not copied, so it gets no line.
    """
    name, folder = F.col("cluster_name"), F.col("cluster_dir")
    start = chosen.select(*_event(F.col("sel_order"), F.col("cluster_id"), 0, -1, 0,
                                  F.concat(name, F.lit(EXPORT_STARTED))))
    d = docs.select("cluster_id", "payload").join(chosen, "cluster_id")
    listed = F.coalesce(is_valid_json(F.col("payload"))
                        & (F.coalesce(statuses_length(F.col("payload")), F.lit(0)) > 0), F.lit(False))
    manifest = F.concat(F.lit(manifest_root.rstrip("/") + "/"), folder, F.lit("/"),
                        F.col("run_date_text"), F.lit("/"), folder, F.lit(".json"))
    json_line = (d.filter(listed).select(*_event(
        F.col("sel_order"), F.col("cluster_id"), 1, -1, 0,
        F.concat(folder, F.lit(JSON_EXPORTED), manifest))))
    e = entries.select("cluster_id", "pos", "status", "messages").join(chosen, "cluster_id")
    reason = F.coalesce(F.array_join(F.col("messages"), "; "), F.lit(""))
    failed = e.filter(is_failed(F.col("status"))).select(*_event(
        F.col("sel_order"), F.col("cluster_id"), 2, F.col("pos"), 0,
        F.concat(name, F.lit(STATUS_FAILED), reason, F.lit("\n"))))
    c = copies.filter(F.col("outcome") != "shadowed").select("cluster_id", "pos", "dst", "outcome", "error").join(chosen, "cluster_id")
    copy_msg = F.when(F.col("outcome") == "failed",
                      F.concat(name, F.lit(LIBRARY_EXPORT_FAILED),
                               F.coalesce(F.col("error"), F.lit("source not found"))))
    copy_msg = copy_msg.otherwise(F.concat(name, F.lit(LIBRARY_EXPORTED), F.col("dst")))
    copied = c.select(*_event(F.col("sel_order"), F.col("cluster_id"), 2, F.col("pos"), 1, copy_msg))
    finish = chosen.sparkSession.range(1).select(*_event(LAST, "", 0, 0, 0, F.lit(EXPORT_FINISHED)))
    return start.unionByName(json_line).unionByName(failed).unionByName(copied).unionByName(finish)


def _poll_lines(progress: DataFrame) -> DataFrame:
    """Two count lines per poll up to the completing one, then COMPLETED and the counts again."""
    p = progress.join(completing_polls(progress), "rollout_id", "left")
    this = F.struct("poll_ts", "poll_id")
    p = p.filter(F.col("done").isNull() | (this <= F.col("done")))
    den = F.col("denominator").cast("string")
    inst = F.concat(F.col("installed").cast("string"), F.lit("/"), den, F.lit(" have installed"))
    fail = F.concat(F.col("failed").cast("string"), F.lit("/"), den, F.lit(" have failed\n"))
    last = F.coalesce(F.col("poll_id") == F.col("done.poll_id"), F.lit(False))
    lines = F.when(last, F.array(inst, fail, F.lit(COMPLETED), inst, fail)).otherwise(F.array(inst, fail))
    return p.select(F.col("rollout_id").alias("request_id"), F.unix_micros("poll_ts").alias("at"), "poll_id",
                    F.posexplode(lines).alias("line", "message"))


def import_events(requests: DataFrame, plan: DataFrame, progress: DataFrame) -> DataFrame:
    """Messages of restore and manual install runs.

    ``requests`` has `request_id`, `source_cluster`, `target_cluster` and
    `import_date`, one row for every request, also for those that cannot be
    served; ``plan`` the restore rows (`request_id`, `pos`, `lib_type`,
    `from_backup`, `restore_json`, `restored`); ``progress`` the counts of each
    poll. Every request logs a start line; locations, polls and the final line
    follow where there are any.
    """
    who = requests.select("request_id", "source_cluster", "target_cluster", "import_date")
    rid = F.col("request_id")
    extra = {c: F.col(c) for c in ("source_cluster", "target_cluster", "import_date")}
    start = who.select(*_event(rid, "", 0, -1, 0, F.lit(IMPORT_STARTED + "\n"), **extra))
    loc = F.when(F.col("from_backup"),
                 F.concat(F.lit(IMPORT_LOCATION), F.col("lib_type"), F.lit("->"), F.col("restored")))
    loc = loc.otherwise(F.concat(F.lit(IMPORT_LOCATION + "REMOTE_REPO->"), F.col("restore_json")))
    locations = plan.join(who, "request_id").select(*_event(rid, "", 1, F.col("pos"), 0, loc, **extra))
    polls = _poll_lines(progress).join(who, "request_id").select(*_event(
        rid, "", 2, F.col("at"), F.col("line"), F.col("message"), o_tie=F.col("poll_id"), **extra))
    finished = completing_polls(progress).select(F.col("rollout_id").alias("request_id"))
    finish = finished.join(who, "request_id").select(*_event(rid, "", 3, 0, 0, F.lit(IMPORT_FINISHED), **extra))
    return start.unionByName(locations).unionByName(polls).unionByName(finish)
